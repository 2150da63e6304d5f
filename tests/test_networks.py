"""Test name clusters, fund groups and transfer paths against brute-force searches."""

import random
from collections import defaultdict
from functools import cache
from itertools import combinations, pairwise
from os.path import commonprefix

from commonpot.operators.graphs import compute_shortest_paths, with_connected_component
from commonpot.queries import donors, projects, quality
from tests.helpers import (
    assert_same_rows,
    group_records,
    get_projects_linked_by_id,
    stored,
    sum_column,
)


def connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def is_fuzzy_match(name_a, name_b):
    prefix_len = len(commonprefix([name_a, name_b]))
    left = name_a[prefix_len:]
    right = name_b[prefix_len:]
    within_one_edit = left[1:] == right[1:] or left[1:] == right or left == right[1:]
    return name_a == name_b or (within_one_edit and min(len(name_a), len(name_b)) >= 8)


@cache
def all_clusters(data_dir):
    groups = group_records(stored(data_dir, "fund_projects"), "organization_name")
    by_name = {name: group for (name,), group in groups.items()}
    normalized = {name: " ".join(name.lower().split()) for name in by_name}
    edges = (
        pair
        for pair in combinations(by_name, 2)
        if is_fuzzy_match(normalized[pair[0]], normalized[pair[1]])
    )
    return [
        (
            name,
            min(cluster, key=lambda member: (-len(by_name[member]), member)),
            len(cluster),
            len(by_name[name]),
            sum(sum_column(by_name[member], "budget") for member in cluster),
        )
        for name, cluster in connected_components(by_name, edges).items()
    ]


def test_organization_clusters_match_brute_force(spark, data_dir):
    assert_same_rows(
        projects.organization_name_clusters(spark, data_dir), all_clusters(data_dir)
    )


def test_cluster_ranking_aggregates_name_variants(spark, data_dir):
    canonical_names = {
        name: canonical for name, canonical, *_ in all_clusters(data_dir)
    }
    linked = (
        project | {"cluster": canonical_names.get(project["organization_name"])}
        for project in get_projects_linked_by_id(data_dir)
    )
    totals = [
        (
            cluster,
            len(group_records(group, "organization_name")),
            sum_column(group, "budget"),
            sum(project["chf_project_code"] is not None for project in group),
        )
        for (cluster,), group in group_records(linked, "cluster").items()
    ]
    top_clusters = sorted(totals, key=lambda row: (-row[2], row[0]))[:20]
    expected = ((*row, rank) for rank, row in enumerate(top_clusters, start=1))
    result = projects.top_organization_clusters(spark, data_dir, link="pooled_fund_id")
    assert_same_rows(result, expected)


def test_fund_ids_are_grouped_by_shared_names(spark, data_dir):
    records = stored(data_dir, "fund_contributions") + stored(data_dir, "fund_projects")
    names = {
        fund: {(row["pooled_fund_name"] or "").strip() for row in fund_rows} - {""}
        for (fund,), fund_rows in group_records(records, "pooled_fund_id").items()
    }
    edges = (
        (src, dst) for src, dst in combinations(names, 2) if names[src] & names[dst]
    )
    expected = (
        (
            fund,
            min(group),
            len(group),
            len(set().union(*(names[member] for member in group))),
        )
        for fund, group in connected_components(names, edges).items()
    )
    assert_same_rows(quality.fund_identity_groups(spark, data_dir), expected)


def test_transfer_reach_follows_same_year_transfers(spark, data_dir):
    direct_funds = defaultdict(set)
    transfer_targets = defaultdict(set)
    payments = (
        row
        for row in stored(data_dir, "fund_contributions")
        if (row["paid_amt"] or 0) > 0
    )
    for (year, fund), group in group_records(
        payments, "fiscal_year", "pooled_fund_id"
    ).items():
        for row in group:
            if row["source_fund_id"] is not None:
                transfer_targets[year, row["source_fund_id"]].add(fund)
            elif row["donor_name"] is not None:
                direct_funds[row["donor_name"].strip(), year].add(fund)
    expected = []
    for (donor, year), funds in direct_funds.items():
        queue, visited = [(fund, 0, fund) for fund in sorted(funds)], set(funds)
        for fund, hops, origin in queue:
            queue += [
                (target, hops + 1, origin)
                for target in transfer_targets[year, fund] - visited
            ]
            visited |= transfer_targets[year, fund]
        expected += [(donor, year, *route) for route in queue]
    assert_same_rows(donors.transfer_reach(spark, data_dir), expected)


def test_connected_components_handle_long_chains_and_hubs(spark):
    nodes = random.Random(1).sample(range(-5000, 5000), 7000)
    chain, (hub, *spokes), isolated = nodes[:4000], nodes[4000:-1], nodes[-1]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes),
        (isolated, isolated),
    ]
    result = with_connected_component(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        "node",
        spark.createDataFrame(edges * 2, "one bigint, other bigint"),
        "component",
    )
    components = {min(group): group for group in (chain, [hub, *spokes], [isolated])}
    assert_same_rows(
        result,
        (
            (node, component_id)
            for component_id, group in components.items()
            for node in group
        ),
    )


def test_shortest_paths_traverse_full_cycle(spark):
    size = 21
    edges = [(1, node, (node + 1) % size) for node in range(size)] + [
        (1, 3, 3),
        (2, 5, 0),
    ]
    result = compute_shortest_paths(
        spark.createDataFrame(edges, "year int, origin int, target int"), "year"
    )
    cycle_paths = [
        (1, a, b, (b - a) % size) for a in range(size) for b in range(size) if a != b
    ]
    assert_same_rows(result, [*cycle_paths, (2, 5, 0, 1)])
