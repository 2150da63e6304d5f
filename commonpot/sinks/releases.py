"""Releases: sets of named tables that are published atomically.

Spark cannot replace several tables at once, and overwriting even one leaves it unreadable if the
job fails midway. Instead, a job writes plain Parquet or CSV to a new folder and then commits a
small manifest that records the location of each table::

    <output folder>/releases/00000002.json
    <output folder>/00000002-5f3a9c1e/<table>/part-*.parquet

Readers use the manifest with the highest number. A manifest may reference earlier folders, so
amending a table writes only what changed. No table or manifest is ever deleted or overwritten;
`list_unreferenced_paths` lists what a retention job can delete. An output folder supports only one
writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from functools import partial
from posixpath import basename
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commonpot.operators.linking import semi_join
from commonpot.operators.scaling import broadcast_if_small
from commonpot.operators.totals import union_by_name
from commonpot.operators.versions import get_latest_per_key
from commonpot.sinks.csv_files import read_csv, write_csv
from commonpot.storage import Folder

_log = logging.getLogger(__name__)

MANIFEST_DIR = "releases"

# Matches the names of release folders and manifests.
_MANAGED_NAME_PATTERN = re.compile(r"\d{8}(-[0-9a-f]{8}|\.json)")

# Stores a recent release number, so the current manifest can be found without a directory listing.
_VERSION_HINT_FILE = "_recent"

# When a table reaches this many parts, its newest parts are compacted into one.
MAX_PARTS = 8

# Number of hash buckets used to cluster tables that are looked up by key.
NUM_BUCKETS = 4096
_BUCKET_COLUMN = "key_bucket"

# Partition column shared by tables written in one pass, whose own year columns may differ in name.
_YEAR_COLUMN = "record_year"


@dataclass
class StoredTable:
    """A table's entry in the manifest.

    Attributes:
        schema: The table schema in Spark's JSON format.
        parts: The table's data folders, oldest first, relative to the output folder.
        keys: Optional upsert keys. A row in a later part replaces earlier rows with the same keys.
        file_format: `parquet` or `csv`.
        searched_by: The lookup columns used to cluster the rows into hash buckets, if any.
        flat: Whether to disable partition discovery when reading subfolders.
        year: The year column, read from partition folder names to allow partition pruning.
    """

    schema: dict[str, Any]
    parts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    searched_by: list[str] = field(default_factory=list)
    flat: bool = False
    year: str | None = None


@dataclass
class Release:
    """The tables and job metadata (`details`) recorded in one manifest."""

    spark: SparkSession
    folder: str
    number: int
    tables: dict[str, StoredTable]
    details: dict[str, Any]

    def paths(self, name: str) -> list[str]:
        """List a table's data folders, for readers outside Spark."""
        if name not in self.tables:
            raise KeyError(
                f"{self.folder} has no table {name!r}, only {sorted(self.tables)}"
            )
        return [f"{self.folder}/{part}" for part in self.tables[name].parts]

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self._read(name, self.paths(name))

    def search(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Read the rows with the given keys, skipping the row groups of all other buckets."""
        columns = self.tables[name].searched_by
        keys_df = lookup_df.select(*columns)
        buckets = [
            str(bucket)
            for (bucket,) in keys_df.select(_hash_bucket(columns)).distinct().collect()
        ]
        bucket_filter = (
            f"{_BUCKET_COLUMN} IN ({', '.join(buckets)})" if buckets else "false"
        )
        return semi_join(
            self._read(name, self.paths(name), bucket_filter),
            broadcast_if_small(keys_df),
        )

    def _read(
        self, name: str, paths: Sequence[str], condition: str = "true"
    ) -> DataFrame:
        entry = self.tables[name]
        schema = StructType.fromJson(entry.schema)
        if entry.file_format == "csv":
            return read_csv(self.spark, paths, schema)
        columns = [
            f"{_YEAR_COLUMN} AS `{column}`" if column == entry.year else f"`{column}`"
            for column in schema.names
        ]
        if entry.searched_by:
            schema.add(_BUCKET_COLUMN, "integer")
        if entry.year:
            schema.add(_YEAR_COLUMN, schema[entry.year].dataType)
        reader = self.spark.read.option("recursiveFileLookup", entry.flat).schema(
            schema
        )

        def scan(*folders: str) -> DataFrame:
            return reader.parquet(*folders).where(condition).selectExpr(*columns)

        if not entry.keys or len(paths) == 1:
            return scan(*paths)
        part_dfs = (
            scan(path).withColumn("_part", F.lit(i)) for i, path in enumerate(paths)
        )
        return get_latest_per_key(union_by_name(*part_dfs), entry.keys, ["_part"]).drop(
            "_part"
        )


@dataclass
class DraftRelease(Release):
    """An unpublished release, visible only to the job that is writing it."""

    token: str = field(default_factory=lambda: uuid4().hex[:8])

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table, and return it as read back from storage."""
        self.tables[name] = StoredTable(
            df.schema.jsonValue(), [self._write_part(name, df, partition_by)]
        )
        return self.table(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Create or replace a table stored as CSV files with headers."""
        write_csv(df, self.reserve(name))
        self.tables[name] = StoredTable(
            df.schema.jsonValue(), [self._part(name)], file_format="csv"
        )

    def append(
        self, name: str, df: DataFrame, searched_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, and return only the new rows as read back from storage.

        A new table is clustered by the `searched_by` columns to support `search`.
        """
        return self.upsert(name, df, (), searched_by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        searched_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like `append`, but replace stored rows with matching keys. `df` must be unique by key."""
        new_entry = StoredTable(
            df.schema.jsonValue(), keys=[*keys], searched_by=[*searched_by]
        )
        entry = self.tables.setdefault(name, new_entry)
        return self._add_part(
            name, self._write_part(name, _cluster_by_bucket(df, entry.searched_by))
        )

    def append_routed(
        self,
        df: DataFrame,
        route: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        year_columns: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by `route`, evaluating `df` only once.

        `columns_by_table` lists the columns of each table. `year_columns` maps each table that is
        partitioned by year to its year column; those tables are written in full by this call.
        Returns each table's new rows as read back from storage.
        """
        year_columns, partition_columns = year_columns or {}, {"table": route}
        if year_columns:
            partition_columns[_YEAR_COLUMN] = F.coalesce(
                *(
                    F.when(route == name, F.col(column))
                    for name, column in year_columns.items()
                )
            )
        part = self._write_part(
            next(iter(columns_by_table)),
            df.withColumns(partition_columns),
            list(partition_columns),
        )
        appended_dfs = {}
        for name, columns in columns_by_table.items():
            Folder(self.spark, f"{self.folder}/{part}/table={name}").create()
            schema = StructType([df.schema[column] for column in columns])
            new_entry = StoredTable(
                schema.jsonValue(),
                flat=name not in year_columns,
                year=year_columns.get(name),
            )
            self.tables.setdefault(name, new_entry)
            appended_dfs[name] = self._add_part(name, f"{part}/table={name}")
        return appended_dfs

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> int:
        """Replace the table's partition for each value of `column` present in `df`.

        Other partitions are unchanged. Returns the number of partitions written.
        """
        part = self._write_part(
            name, df.withColumn("partition", F.col(column)), ["partition"]
        )
        new_partitions = Folder(self.spark, f"{self.folder}/{part}").names()
        entry = self.tables.setdefault(name, StoredTable(df.schema.jsonValue()))
        entry.parts = [
            path for path in entry.parts if basename(path) not in new_partitions
        ]
        entry.parts += [f"{part}/{partition}" for partition in new_partitions]
        return len(new_partitions)

    def omit(self, *names: str) -> None:
        """Remove tables from this release's manifest without deleting their files."""
        for name in names:
            self.tables.pop(name, None)

    def reserve(self, name: str) -> str:
        """Return a path in this release for a new table or other artifact, such as a model."""
        return f"{self.folder}/{self._part(name)}"

    def publish(self) -> None:
        """Commit the manifest, making this draft the folder's current release."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps({"details": self.details, "tables": tables}, indent=1)
        manifests = _manifest_folder(self.spark, self.folder)
        manifests.add_text(f"{self.number:08d}.json", manifest)
        if self.number > 1:
            manifests.replace_text(_VERSION_HINT_FILE, str(self.number))
        _log.info(
            "Published release %d of %s: %s",
            self.number,
            self.folder,
            sorted(self.tables),
        )

    def _part(self, name: str) -> str:
        return f"{self.number:08d}-{self.token}/{name}"

    def _write_part(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        df.write.partitionBy(*partition_by).parquet(self.reserve(name))
        return self._part(name)

    def _add_part(self, name: str, part: str) -> DataFrame:
        self.tables[name].parts.append(part)
        if len(self.tables[name].parts) >= MAX_PARTS:
            self._fold_newest(name)
        return self._read(name, [f"{self.folder}/{part}"])

    def _fold_newest(self, name: str) -> None:
        """Compact two or more of the newest parts into one.

        Works backwards, stopping before a part more than twice the size of all newer ones combined.
        """
        entry, paths = self.tables[name], self.paths(name)
        sizes = [Folder(self.spark, path).size() for path in paths]
        start = len(paths) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = _cluster_by_bucket(
            self._read(name, paths[start:]).hint("rebalance"), entry.searched_by
        )
        entry.parts[start:] = [self._write_part(f"{name}-folded", compacted_df)]


def _hash_bucket(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_BUCKETS)).cast("int")


def _cluster_by_bucket(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by hash bucket. Rebalancing splits a skewed bucket across several tasks."""
    if not columns:
        return df
    bucketed_df = df.withColumn(_BUCKET_COLUMN, _hash_bucket(columns))
    return bucketed_df.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
        _BUCKET_COLUMN
    )


def find_release(spark: SparkSession, folder: str) -> Release | None:
    """Return a folder's current release, or None if nothing has been published."""
    manifests = _manifest_folder(spark, folder)
    number = _find_latest_release_number(manifests)
    if not number:
        return None
    manifest = json.loads(manifests.read_text(f"{number:08d}.json"))
    tables = {name: StoredTable(**entry) for name, entry in manifest["tables"].items()}
    return Release(spark, folder, number, tables, manifest["details"])


def _find_latest_release_number(manifests: Folder) -> int:
    """Scan forward from the version hint, or list the folder if the hint is missing or mid-write."""
    with suppress(Py4JJavaError, ValueError):
        number = (
            int(manifests.read_text(_VERSION_HINT_FILE))
            if manifests.has_file(_VERSION_HINT_FILE)
            else 0
        )
        if manifests.has_file(f"{number:08d}.json"):
            while manifests.has_file(f"{number + 1:08d}.json"):
                number += 1
            return number
    return max(
        (int(name.removesuffix(".json")) for name in manifests.names()), default=0
    )


def get_current_release(spark: SparkSession, folder: str) -> Release:
    """Return a folder's current release.

    Raises:
        FileNotFoundError: No release has been published in the folder.
    """
    release = find_release(spark, folder)
    if release is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return release


def start_draft(
    spark: SparkSession, folder: str, *, amend: bool = False
) -> DraftRelease:
    """Start the next release, either empty or, with `amend`, based on the current release."""
    current = find_release(spark, folder)
    if current is None:
        return DraftRelease(spark, folder, 1, {}, {})
    tables, details = (current.tables, current.details) if amend else ({}, {})
    return DraftRelease(spark, folder, current.number + 1, tables, details)


@contextmanager
def publishing(
    spark: SparkSession, folder: str, *, amend: bool = False
) -> Iterator[DraftRelease]:
    """Yield a draft and publish it if the block exits without an error."""
    draft = start_draft(spark, folder, amend=amend)
    yield draft
    draft.publish()


def publish_table(df: DataFrame, folder: str, name: str) -> Release:
    """Publish a release containing a single table."""
    with publishing(df.sparkSession, folder) as draft:
        draft.write(name, df)
    return draft


def list_unreferenced_paths(spark: SparkSession, folder: str) -> list[str]:
    """List unreferenced manifests and folders left by earlier releases and failed runs.

    Readers of an earlier release may still be using them, so allow a grace period before deleting.
    """
    release = get_current_release(spark, folder)
    referenced = {
        part.partition("/")[0]
        for table in release.tables.values()
        for part in table.parts
    }
    return [
        f"{parent}/{name}"
        for parent in (folder, f"{folder}/{MANIFEST_DIR}")
        for name in Folder(spark, parent).names()
        if _MANAGED_NAME_PATTERN.fullmatch(name)
        and int(name[:8]) < release.number
        and name not in referenced
    ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _manifest_folder(spark: SparkSession, folder: str) -> Folder:
    return Folder(spark, f"{folder}/{MANIFEST_DIR}")
