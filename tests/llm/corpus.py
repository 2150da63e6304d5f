"""Small test corpora and reference word tokenizers. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot.operators.scaling import BROADCAST_LIMIT_SETTING

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row document details digest salt line position size node count score label ids".split()

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu är ñe çi".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences of frequent short words and rare long words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        + "." * (n % 9 == 8)
        for n in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "one",
    "ÄÖ äö İ no break \U0001f600 \x00 é",
    "?!... ---",
    "echo " * 300,
    "x" * 5000,
    generate_text(0, 30_000),
]


def blank_separated(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def alphanumeric(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, source]) rows, plus columns to test name collisions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = spark.createDataFrame(
        make_arrow_table(
            {"doc_id": "int64", "text": "string", "source": "string"}, padded_rows
        )
    )
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    extra_columns["map"] = F.create_map(F.lit(1), "doc_id")
    return df.repartition(partitions).withColumns(extra_columns)


def make_arrow_table(schema: dict[str, str], rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema.items())
    )


def write_corpus(folder, **tables: list[tuple]) -> str:
    """Write all corpus tables to `folder` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def sorted_rows(rows) -> list[tuple]:
    """Return DataFrame rows or plain tuples in a deterministic order for comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
