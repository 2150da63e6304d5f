"""Fixed-size hashes that replace long values to reduce shuffle size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("digest_1", "digest_2")


def digest_columns(*columns: str) -> list[Column]:
    """Hash the columns into a 128-bit digest, returned as the two `DIGEST_COLUMNS`.

    Spark's hash functions skip nulls, so a null indicator for each column is hashed too.
    """
    hash_inputs = [*columns, *(F.isnull(column) for column in columns)]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
