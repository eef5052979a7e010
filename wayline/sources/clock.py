"""Ticks of a clock as a stream, so that windows close while a feed is idle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_clock(lines: DataFrame, time_col: str = "received_at") -> DataFrame:
    """The stream ``lines`` and one row a second that has the current time in ``time_col`` and nulls elsewhere.

    The rows come from Spark's rate source, so each micro-batch has its own again
    when it is repeated.  A tick without text has no words.
    """
    ticks = lines.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    columns = [F.col("timestamp") if f.name == time_col else F.lit(None).cast(f.dataType) for f in lines.schema]
    return lines.unionByName(ticks.select(*[c.alias(f.name) for c, f in zip(columns, lines.schema)]))
