"""UTF-8 CSV with headers for external consumers, in a dialect that round-trips losslessly.

The one exception is that nulls and empty strings are both written as empty fields and read as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commonpot.storage import Folder, resolve_output_folder

# Escape quotes by doubling and preserve whitespace; Spark defaults to backslashes and trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
RECORDS_PER_FILE = 500_000


def write_csv(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write `df` as CSV to a new folder. Part files sorted by name preserve the row order."""
    df.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=records_per_file,
    ).csv(path)


def overwrite_csv_file(
    report: DataFrame, sort_col: str, folder: str, file_name: str
) -> None:
    """Write a report to a single named CSV file, sorting by `sort_col` and then dropping it."""
    spark = report.sparkSession
    staging_dir = resolve_output_folder(spark)
    write_csv(
        report.repartition(1).sortWithinPartitions(sort_col).drop(sort_col),
        staging_dir,
        0,
    )
    (part_file,) = Folder(spark, staging_dir).names()
    Folder(spark, folder).replace_with_copy(
        file_name, Folder(spark, staging_dir), part_file
    )


def read_csv_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files with identical headers into string columns named after the header fields."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        list(paths)
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files with identical headers and cast to `schema`, resolving columns by name."""
    raw_df = read_csv_text(spark, paths)
    return raw_df.select(*(raw_df[field.name].cast(field.dataType) for field in schema))
