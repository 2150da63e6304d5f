"""Command-line interface for running batch jobs on downloaded files and running named queries."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from posixpath import split

from pyspark.sql import DataFrame, SparkSession

from commonpot.jobs import bundles, ingest, maintenance, reader_tables, reports
from commonpot.jobs.methodology import Provenance
from commonpot.jobs.refresh import STAGES, RefreshRun
from commonpot.operators.linking import FUND_ID, FUND_NAME
from commonpot.plans.crosswalk import build_annotated_crosswalk
from commonpot.queries import catalog
from commonpot.session import build_session
from commonpot.settings import DEFAULT_SCOPE, SNAPSHOT_DATE, Scope
from commonpot.sinks.releases import (
    Release,
    get_current_release,
    find_release,
    publish_table,
    list_unreferenced_paths,
)
from commonpot.sources.documents import read_csv_document, read_xml_documents
from commonpot.sources.downloads import CONTRIBUTION, PROJECT, read_folder
from commonpot.sources.lookups import BuiltInLookups
from commonpot.sources.tables import Tables
from commonpot.sources.xml_feed import PROJECT_TAG
from commonpot.storage import Folder

_OPTIONS = {
    "--tables": {"required": True, "help": "folder of the stored Parquet tables"},
    "--lookups": {
        "help": "folder of announcements, aliases and note rules; default: built in"
    },
    "--boundaries": {"help": "Parquet table of country shapes, for the labelled map"},
    "--out": {"required": True, "help": "folder to publish in"},
    "--contributions": {
        "required": True,
        "help": "downloaded contributions: a file or a folder",
    },
    "--projects": {"required": True, "help": "downloaded projects: a file or a folder"},
    "--files": {"required": True, "help": "one downloaded feed: a file or a folder"},
    "--feed": {"required": True, "choices": [CONTRIBUTION, PROJECT]},
    "--record-tag": {"default": PROJECT_TAG, "help": "XML tag of a project record"},
    "--time-formats": {
        "nargs": "+",
        "default": (),
        "help": "patterns for times that are not ISO",
    },
    "--country-bundle": {"required": True, "help": "output folder of country-bundle"},
    "--global-bundle": {"required": True, "help": "output folder of global-bundle"},
    "--funding-bundle": {"required": True, "help": "output folder of funding-bundle"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time to record; default: now",
    },
    "--run-id": {"required": True, "help": "name of the run; give it again to resume"},
    "--hold-at": {
        "choices": list(STAGES),
        "help": "write this stage but do not publish it",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": SNAPSHOT_DATE,
        "help": "day to age to",
    },
    "--link": {
        "choices": [FUND_NAME, FUND_ID],
        "default": FUND_NAME,
        "help": "link to projects",
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to print"},
    "--donor": {
        "default": DEFAULT_SCOPE.donor,
        "help": "name in the country-fund feeds",
    },
    "--global-donor": {
        "default": DEFAULT_SCOPE.global_donor,
        "help": "name in the global feeds",
    },
    "--donor-label": {
        "default": DEFAULT_SCOPE.donor_label,
        "help": "short name for table names",
    },
    "--year": {"type": int, "default": DEFAULT_SCOPE.year, "help": "report year"},
}
_SCOPE_OPTIONS = ("--donor", "--global-donor", "--donor-label", "--year")
_LOAD_OPTIONS = ("--files", "--feed", "--out", "--time-formats")
_BUNDLE_OPTIONS = (
    "--contributions",
    "--projects",
    "--out",
    "--run-time",
    "--time-formats",
    *_SCOPE_OPTIONS,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="commonpot", description="Pooled-funding analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, run_time=datetime.now())
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    add_command("load-csv", _load_csv, *_LOAD_OPTIONS)
    add_command("load-xml", _load_xml, *_LOAD_OPTIONS, "--year", "--record-tag")
    add_command("country-bundle", _run_country_bundle, "--lookups", *_BUNDLE_OPTIONS)
    add_command("funding-bundle", _run_funding_bundle, *_BUNDLE_OPTIONS)
    add_command("global-bundle", _run_global_bundle, *_BUNDLE_OPTIONS)
    add_command(
        "paid-ratios",
        _run_paid_ratios,
        "--funding-bundle",
        "--out",
        "--run-time",
        *_SCOPE_OPTIONS,
    )
    add_command("charts", _run_charts, "--funding-bundle", "--out", *_SCOPE_OPTIONS)
    add_command(
        "crosswalk",
        _run_crosswalk,
        "--country-bundle",
        "--lookups",
        "--out",
        "--run-time",
        *_SCOPE_OPTIONS,
    )
    source_flags = ("--country-bundle", "--global-bundle", "--lookups", "--boundaries")
    add_command(
        "summary", _run_summary, *source_flags, "--out", "--run-time", *_SCOPE_OPTIONS
    )
    add_command(
        "reader-tables",
        _run_reader_tables,
        "--tables",
        "--out",
        "--run-time",
        *_SCOPE_OPTIONS,
    )
    add_command(
        "refresh",
        _run_refresh,
        "--tables",
        "--out",
        "--run-id",
        "--hold-at",
        *_SCOPE_OPTIONS,
    )
    add_command("merge-updates", _merge_updates, "--tables", "--out")
    add_command(
        "reload-year", _reload_year, "--projects", "--tables", "--out", "--year"
    )
    add_command("queries", _list_queries)
    query_parser = add_command(
        "query", _run_query, "--tables", "--rows", "--as-of", "--link", *_SCOPE_OPTIONS
    )
    query_parser.add_argument("name", choices=list(catalog()), metavar="name")
    query_parser.add_argument(
        "--out", help="folder to publish in; default: the shared scratch area"
    )
    show_parser = add_command("show", _show_tables, "--rows")
    show_parser.add_argument("folder")
    show_parser.add_argument("table", nargs="?")
    add_command("unused", _list_unused_paths).add_argument("folder")
    return parser


def _load_csv(options: Namespace) -> None:
    """Load a country-fund CSV file, or a folder of them, into a typed table."""
    downloads = _read_downloads(options.files, options.feed)
    _print_table_paths(
        ingest.load_csv(downloads, options.feed, options.out, options.time_formats)
    )


def _load_xml(options: Namespace) -> None:
    """Load a global-fund XML file, or a folder of them, into a typed table."""
    downloads = _read_downloads(
        options.files, options.feed, options.year, options.record_tag
    )
    if options.feed == CONTRIBUTION:
        _print_table_paths(
            ingest.load_contribution_xml(downloads, options.out, options.time_formats)
        )
    else:
        _print_table_paths(
            ingest.load_project_xml(downloads, options.out, options.record_tag)
        )


def _run_country_bundle(options: Namespace) -> None:
    """Rebuild the country-fund bundle, with the crosswalk, from CSV files."""
    lookups = _load_lookups(options)
    bundle = bundles.publish_country_fund_bundle(
        _read_csv_feeds(options),
        lookups.announcements,
        lookups.aliases,
        options.out,
        _build_scope(options),
        _build_provenance(options),
        options.time_formats,
    )
    _print_table_paths(bundle)


def _run_funding_bundle(options: Namespace) -> None:
    """Rebuild the donor's funding bundle from CSV files."""
    downloads = _read_csv_feeds(options)
    bundle = bundles.publish_donor_funding_bundle(
        downloads,
        options.out,
        _build_scope(options),
        _build_provenance(options),
        options.time_formats,
    )
    _print_table_paths(bundle)


def _run_global_bundle(options: Namespace) -> None:
    """Rebuild the global-fund bundle from one year's XML files."""
    downloads = _read_csv_feeds(options, options.year)
    bundle = bundles.publish_global_fund_bundle(
        downloads,
        options.out,
        _build_scope(options),
        _build_provenance(options),
        options.time_formats,
    )
    _print_table_paths(bundle)


def _run_paid_ratios(options: Namespace) -> None:
    """Publish the paid ratios from the donor's funding bundle."""
    bundle = get_current_release(_get_spark_session(), options.funding_bundle)
    scope = _build_scope(options)
    _print_table_paths(
        reports.publish_paid_ratios(bundle, options.out, scope, options.run_time.date())
    )


def _run_charts(options: Namespace) -> None:
    """Publish the data for the three charts from the donor's funding bundle."""
    bundle = get_current_release(_get_spark_session(), options.funding_bundle)
    _print_table_paths(
        reports.publish_charts(bundle, options.out, _build_scope(options))
    )


def _run_crosswalk(options: Namespace) -> None:
    """Publish the annotated crosswalk from the country-fund bundle."""
    bundle = get_current_release(_get_spark_session(), options.country_bundle)
    lookups = _load_lookups(options)
    crosswalk_df = build_annotated_crosswalk(
        bundle.table(bundles.COUNTRY_CONTRIBUTIONS),
        bundle.table(bundles.COUNTRY_PROJECTS),
        lookups.announcements,
        lookups.aliases,
        lookups.note_rules,
        _build_scope(options),
    )
    run_date = options.run_time.date()
    _print_table_paths(
        reports.publish_crosswalk(
            crosswalk_df, options.out, _build_scope(options), run_date
        )
    )


def _run_summary(options: Namespace) -> None:
    """Publish the combined summary, its display table and the map data from two bundles."""
    spark = _get_spark_session()
    lookups = _load_lookups(options)
    out_dir = options.out
    summary_release = reports.publish_combined_summary(
        get_current_release(spark, options.country_bundle),
        get_current_release(spark, options.global_bundle),
        lookups.announcements,
        lookups.aliases,
        f"{out_dir}/summary",
        _build_scope(options),
    )
    _print_table_paths(
        summary_release,
        reports.publish_summary_display(
            summary_release,
            f"{out_dir}/display",
            _build_scope(options),
            options.run_time.date(),
        ),
        reports.publish_choropleth(
            summary_release, lookups.aliases, f"{out_dir}/choropleth"
        ),
    )
    if options.boundaries:
        boundaries = spark.read.parquet(options.boundaries)
        _print_table_paths(
            reports.publish_labelled_map(
                summary_release, boundaries, lookups.aliases, f"{out_dir}/map"
            )
        )


def _run_reader_tables(options: Namespace) -> None:
    """Write the three presentation tables and their notes under fixed file names."""
    tables = Tables(_get_spark_session(), options.tables)
    reader_tables.publish(
        tables, options.out, _build_scope(options), options.run_time.date()
    )


def _run_refresh(options: Namespace) -> None:
    """Run or resume the pipeline from the stored feeds to the map data."""
    tables = Tables(_get_spark_session(), options.tables)
    refresh = RefreshRun(tables, options.out, _build_scope(options), options.run_id)
    refresh.run(options.hold_at)
    if options.hold_at is None:
        refresh.report().show(truncate=False)


def _merge_updates(options: Namespace) -> None:
    """Merge contribution updates into a store, initializing it from the snapshot if it is new."""
    tables = Tables(_get_spark_session(), options.tables)
    if find_release(tables.spark, options.out) is None:
        maintenance.create_contribution_store(tables.contributions, options.out)
    _print_table_paths(maintenance.merge_updates(tables.updates, options.out))


def _reload_year(options: Namespace) -> None:
    """Replace one year of the stored global-fund projects with downloaded XML files."""
    tables = Tables(_get_spark_session(), options.tables)
    if find_release(tables.spark, options.out) is None:
        maintenance.store_global_projects(tables.global_projects, options.out)
    downloads = _read_downloads(options.projects, PROJECT, options.year)
    store = maintenance.reload_year(downloads, options.out, options.year)
    maintenance.summarize_stored_years(store).orderBy("feed_year").show(truncate=False)


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in catalog().items():
        print(f"{name}\n    {inspect.getdoc(query)}")


def _run_query(options: Namespace) -> None:
    """Run a named query and print its first rows."""
    query = catalog()[options.name]
    available_kwargs = {
        "scope": _build_scope(options),
        "out_dir": options.out,
        "as_of": options.as_of,
    }
    available_kwargs["link"] = options.link
    query_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    result = query(_get_spark_session(), options.tables, **query_kwargs)
    if options.out and "out_dir" not in query_kwargs:
        result = publish_table(result, options.out, options.name).table(options.name)
    result.show(options.rows, truncate=False)


def _show_tables(options: Namespace) -> None:
    """List the tables published in a folder, or print the first rows of one."""
    release = get_current_release(_get_spark_session(), options.folder)
    if options.table:
        release.table(options.table).show(options.rows, truncate=False)
    else:
        _print_table_paths(release)


def _list_unused_paths(options: Namespace) -> None:
    """List the paths that a retention job may remove."""
    for path in list_unreferenced_paths(_get_spark_session(), options.folder):
        print(path)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_lookups(options: Namespace) -> Tables | BuiltInLookups:
    return (
        Tables(_get_spark_session(), options.lookups)
        if options.lookups
        else BuiltInLookups(_get_spark_session())
    )


def _build_scope(options: Namespace) -> Scope:
    return Scope(options.donor, options.global_donor, options.year, options.donor_label)


def _build_provenance(options: Namespace) -> Provenance:
    return Provenance(options.contributions, options.projects, options.run_time)


def _read_downloads(
    path: str, feed: str, year: int | None = None, project_tag: str = PROJECT_TAG
) -> DataFrame:
    """Read a folder of pages or a single file of any size, as XML if `year` is set, else CSV."""
    spark, (parent, name) = _get_spark_session(), split(path)
    if not Folder(spark, parent or ".").has_file(name):
        return read_folder(spark, path, feed, year)
    if year is None:
        return read_csv_document(spark, path, feed).drop("feed_year")
    return read_xml_documents(spark, {year: path}, feed, project_tag)


def _read_csv_feeds(options: Namespace, year: int | None = None) -> DataFrame:
    contributions = _read_downloads(options.contributions, CONTRIBUTION, year)
    return contributions.unionByName(_read_downloads(options.projects, PROJECT, year))


def _print_table_paths(*releases: Release) -> None:
    for release in releases:
        for name in sorted(release.tables):
            print(name, *release.paths(name), sep="\t")
