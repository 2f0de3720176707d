"""Table checksums for change detection, independent of row order and storage layout."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


class Digest(NamedTuple):
    n_rows: int
    checksum: str | None


def compute_digest(df: DataFrame) -> Digest:
    """Compute the row count and checksum in a single scan, without shuffling the rows."""
    return Digest(*df.agg(count("*"), checksum(df)).first())


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression that sums the row hashes over all columns."""
    return F.sum(row_hash(df).cast("decimal(28)")).cast("string")


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. `xxhash64` skips nulls, so each column's null flag is hashed too."""
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    return expr(f"xxhash64({hash_args})")
