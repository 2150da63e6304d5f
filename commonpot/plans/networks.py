"""Graph analyses: organization name clustering, fund id resolution and transfer reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.functions.money import total
from commonpot.functions.text import comparison_form, strip
from commonpot.operators.graphs import compute_shortest_paths, with_connected_component
from commonpot.operators.linking import FUND_ID, FUND_NAME
from commonpot.operators.scaling import (
    broadcast_if_small,
    checkpoint,
    prepare_lookup,
    repartition_scan,
)
from commonpot.operators.selection import filter_not_null
from commonpot.operators.spelling import build_one_edit_edges
from commonpot.operators.totals import union_by_name

# In shorter names, such as acronyms, a single edit usually indicates a different organization.
MIN_TYPO_LENGTH = 8


def cluster_organizations(projects: DataFrame) -> DataFrame:
    """Cluster organization name variants and label each cluster with its most frequent name.

    Names are linked if they are within one edit after normalizing case and whitespace. Clusters
    are the connected components of these links, and matching is exhaustive.
    """
    name_col = "organization_name"
    name_stats = checkpoint(
        filter_not_null(projects, name_col)
        .groupBy(name_col)
        .agg(F.count("*").alias("project_rows"), total("budget").alias("budget"))
        .withColumn("form", comparison_form(name_col))
    )
    normalized_names = checkpoint(
        name_stats.select("form")
        .distinct()
        .withColumn("form_id", F.monotonically_increasing_id())
    )
    fuzzy_candidates = repartition_scan(normalized_names).where(
        F.length("form") >= MIN_TYPO_LENGTH
    )
    edges = build_one_edit_edges(fuzzy_candidates, "form_id", "form")
    members = checkpoint(
        name_stats.join(
            with_connected_component(normalized_names, "form_id", edges, "cluster"),
            "form",
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min(F.struct(-F.col("project_rows"), name_col))[name_col].alias(
            "cluster_name"
        ),
        F.count("*").alias("cluster_size"),
        total("budget").alias("cluster_budget"),
    )
    return members.join(prepare_lookup(clusters), "cluster").select(
        name_col, "cluster_name", "cluster_size", "project_rows", "cluster_budget"
    )


def fund_identity_groups(contributions: DataFrame, projects: DataFrame) -> DataFrame:
    """Group fund ids connected by shared names to identify renamed or renumbered funds."""
    raw_names = union_by_name(
        *(feed.select(FUND_ID, FUND_NAME) for feed in (contributions, projects))
    )
    names = checkpoint(
        filter_not_null(raw_names, FUND_ID)
        .distinct()
        .select(FUND_ID, F.nullif(strip(FUND_NAME), F.lit("")).alias("name"))
    )
    min_id_by_name = (
        filter_not_null(names, "name")
        .groupBy("name")
        .agg(F.min(FUND_ID).alias("first_holder"))
    )
    edges = names.join(min_id_by_name, "name").select(FUND_ID, "first_holder")
    members = with_connected_component(names, FUND_ID, edges, "group_id")
    groups = members.groupBy("group_id").agg(
        F.count_distinct(FUND_ID).alias("id_count"),
        F.count_distinct("name").alias("name_count"),
    )
    return (
        members.select(FUND_ID, "group_id")
        .distinct()
        .join(groups, "group_id")
        .select(FUND_ID, "group_id", "id_count", "name_count")
    )


def transfer_reach(contributions: DataFrame) -> DataFrame:
    """Find the funds each donor reaches directly or through same-year inter-fund transfers.

    There are far fewer funds than donors, so shortest paths are computed once between funds and
    then joined to donors. The result shows reachability only; no amounts are attributed.
    """
    year_col = "fiscal_year"
    is_transfer = F.col("source_fund_id").isNotNull()
    payments = checkpoint(
        filter_not_null(contributions, year_col, FUND_ID)
        .where(F.col("paid_amt") > 0)
        .withColumn("donor", F.when(~is_transfer, strip("donor_name")))
        .select(year_col, FUND_ID, "source_fund_id", "donor")
        .distinct()
    )
    transfers = payments.where(is_transfer).select(
        year_col,
        F.col("source_fund_id").alias("origin"),
        F.col(FUND_ID).alias("target"),
    )
    donor_funds = filter_not_null(payments, "donor").select(
        "donor", year_col, F.col(FUND_ID).alias("origin")
    )
    direct_paths = donor_funds.withColumns(
        {"target": F.col("origin"), "hops": F.lit(0)}
    )
    indirect_paths = donor_funds.join(
        broadcast_if_small(compute_shortest_paths(transfers, year_col)),
        [year_col, "origin"],
    )
    return (
        union_by_name(direct_paths, indirect_paths)
        .groupBy("donor", year_col, F.col("target").alias(FUND_ID))
        .agg(
            F.min(F.struct("hops", F.col("origin").alias("origin_fund_id"))).alias(
                "route"
            )
        )
        .select("donor", year_col, FUND_ID, "route.*")
    )
