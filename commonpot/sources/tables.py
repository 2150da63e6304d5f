"""Read the source Parquet tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from commonpot import schemas
from commonpot.storage import Folder


@dataclass(frozen=True)
class Tables:
    """Reader for a folder in which each table is a file or subfolder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        columns = schemas.TABLE_SCHEMAS[table]
        reader = self.spark.read.schema(schemas.to_ddl(columns))
        return reader.parquet(self.path(table)).selectExpr(*columns)

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream, with at most `files_per_batch` files per micro-batch."""
        # The streaming file source rejects a single-file path, so braces turn it into a glob.
        # Folders are passed as is, because a glob would break partition discovery.
        is_file = Folder(self.spark, self.folder).has_file(f"{table}.parquet")
        return (
            self.spark.readStream.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[table]))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(self.path(f"{{{table}}}" if is_file else table))
            .select(*schemas.TABLE_SCHEMAS[table])
        )

    @property
    def contributions(self) -> DataFrame:
        """One row per donor contribution to a country fund."""
        return self.read("fund_contributions")

    @property
    def projects(self) -> DataFrame:
        """One row per project approved by a country fund."""
        return self.read("fund_projects")

    @property
    def updates(self) -> DataFrame:
        """One row per version of a contribution seen after the snapshot."""
        return self.read("contribution_updates")

    @property
    def global_contributions(self) -> DataFrame:
        """One row per contribution to the global fund, with its lists of instalments."""
        return self.read("global_contributions")

    @property
    def global_projects(self) -> DataFrame:
        """One row per allocation of the global fund."""
        return self.read("global_projects")

    @property
    def csv_downloads(self) -> DataFrame:
        """One row per downloaded page of a country-fund feed."""
        return self.read("fund_feed_files")

    @property
    def xml_downloads(self) -> DataFrame:
        """One row per downloaded page of a global-fund feed."""
        return self.read("global_feed_files")

    @property
    def announcements(self) -> DataFrame:
        """One row per country named in one of the donor's announcements."""
        return self.read("announcements")

    @property
    def aliases(self) -> DataFrame:
        """One row per name alias and kind."""
        return self.read("name_aliases")

    @property
    def note_rules(self) -> DataFrame:
        """One row per rule used to annotate the crosswalk."""
        return self.read("note_rules")

    @property
    def boundaries(self) -> DataFrame:
        """One row per country geometry."""
        return self.read("boundaries")
