"""Text lines from what sockets delivered, read by read.

A read holds a piece of a line, a whole line or several.  Lines end at each line
feed; one carriage return before it goes, too.  Pieces of a line may lie in any
number of reads, also of a connection that carries much of all text: which line a
read goes on with is found by a prefix scan over buckets of reads, and only the
first and last piece of a read are ever brought together with others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.ordered import prior_max

READS_PER_BUCKET = 10_000
# A line's id is its last read's id and its place among the lines that end there.
PLACE_BITS = 24

LINE_PIECES = "conn_id BIGINT, read_id BIGINT, received_at TIMESTAMP, data STRING"


def lines_and_rests(reads: DataFrame, reads_per_bucket: int = READS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Cut ``reads(conn_id, read_id, received_at, data)`` into lines.

    Returns the finished lines as ``(line_id, conn_id, received_at, value)``, stamped
    with the arrival of the read that finished them, and the unfinished text of
    each connection as one read without a line feed.  That read has the id and time
    of its last piece; put before later reads, it is gone on with.
    """
    parts = F.split("data", "\n", -1)
    # The newest earlier read with a line feed tells which line a read begins in.
    cut = reads.withColumn("ends", F.when(F.contains("data", F.lit("\n")), F.col("read_id")))
    bucket = F.floor(F.col("read_id") / reads_per_bucket).cast("bigint")
    cut = prior_max(cut, "ends", ["read_id"], bucket, "began", keys=["conn_id"]).withColumn("parts", parts)
    last = F.size("parts") - 1

    whole = cut.where(last > 1).select("conn_id", "read_id", "received_at", F.posexplode(F.slice("parts", 2, last - 1)).alias("place", "value"))
    whole = whole.withColumn("place", F.col("place") + 1)

    head = F.struct(F.coalesce("began", F.lit(-1)).alias("began"), F.get("parts", F.lit(0)).alias("text"), (last > 0).alias("finished"))
    tail = F.struct(F.col("read_id").alias("began"), F.get("parts", last).alias("text"), F.lit(False).alias("finished"))
    pieces = cut.select("conn_id", "read_id", "received_at", F.explode(F.when(last > 0, F.array(head, tail)).otherwise(F.array(head))).alias("piece"))
    joined = pieces.groupBy("conn_id", "piece.began").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("read_id", "piece.text"))), lambda x: x["text"]), "").alias("value"),
        F.max(F.struct("read_id", "received_at")).alias("end"), F.max("piece.finished").alias("finished"),
    )
    joined = joined.select("conn_id", "end.read_id", "end.received_at", "value", "finished")
    rests = joined.where(~F.col("finished") & (F.col("value") != "")).select("conn_id", "read_id", "received_at", F.col("value").alias("data"))

    lines = joined.where("finished").select("conn_id", "read_id", "received_at", F.lit(0).alias("place"), "value").unionByName(whole)
    return lines.select(
        (F.shiftleft("read_id", PLACE_BITS) + F.col("place")).alias("line_id"), "conn_id", "received_at",
        F.regexp_replace("value", r"\r\z", "").alias("value"),
    ), rests
