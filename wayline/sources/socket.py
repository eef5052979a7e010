"""Live text lines from a TCP socket, stamped on arrival.

Spark's socket source runs on the driver and cannot replay after a failure,
so it suits demonstrations and small feeds; production feeds land as files
(see ``wayline.sources.tables.stream_line_feed``) or come from a log broker.
The output has the line feed's columns so every word count accepts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_HOST = "localhost"
DEFAULT_PORT = 8080


def socket_lines(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> DataFrame:
    """Newline-delimited lines from ``host:port`` as a streaming DataFrame with
    columns ``line_id, channel, received_at, event_time, value``.

    ``received_at`` is the arrival stamp the source adds; ``event_time`` is
    null (a raw socket carries no producer stamp) and ``line_id`` is null.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(f"{host}:{port}").alias("channel"),
        F.col("timestamp").alias("received_at"),
        F.lit(None).cast("timestamp").alias("event_time"),
        F.col("value"),
    )
