"""A bounded input from records held in the program, in list order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_records(spark: SparkSession, records: Sequence[tuple], schema: str, seq_col: str = "seq") -> DataFrame:
    """The records as a DataFrame with their list position in ``seq_col``
    (0-based), so later operators can keep list order explicitly: row order
    is not kept across a shuffle."""
    struct = spark.createDataFrame([], schema).schema
    with_seq = T.StructType([*struct.fields, T.StructField(seq_col, T.LongType(), False)])
    return spark.createDataFrame([(*r, i) for i, r in enumerate(records)], with_seq)
