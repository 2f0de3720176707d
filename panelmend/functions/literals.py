"""Literals for small lookup tables."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def constant(value: list | dict, data_type: str) -> Column:
    """Create a single literal from a list or dictionary; `F.lit` would build it element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike with `createDataFrame`, reading it needs no Python workers."""
    return spark.range(0, 1, 1, 1).select(
        inline(constant(rows, f"array<struct<{schema}>>"))
    )
