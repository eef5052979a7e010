"""Lines of text as a table, and in a text folder that one writer at a time fills."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# What the writer of the text folder reads before it hands on to the next one.
TURN_BYTES = 256 << 20
_FILE_ROWS = 4_000_000


def _turns(spark: SparkSession, table: str, size: int) -> Iterator[list[str]]:
    """The files of ``table`` in order, as many at a time as take ``size`` bytes; one at least."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/part-*")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    turn, taken = [], 0
    for file in files:
        if turn and taken + file.getLen() > size:
            yield turn
            turn, taken = [], 0
        turn.append(file.getPath().toString())
        taken += file.getLen()
    if turn:
        yield turn


def printed(lines: DataFrame, folder: str, column: str, turn_bytes: int = TURN_BYTES) -> DataFrame:
    """Write ``lines`` to a table with all tasks, and ``column`` from there to text files.

    Only one task writes text at any time.  It takes a bounded part of the table, then
    the next one goes on, so no task has to read all lines.
    """
    spark = lines.sparkSession
    lines.write.option("maxRecordsPerFile", _FILE_ROWS).parquet(f"{folder}/table")
    table = spark.read.schema(lines.schema).parquet(f"{folder}/table")
    for files in _turns(spark, f"{folder}/table", turn_bytes):
        spark.read.schema(lines.schema).parquet(*files).select(column).coalesce(1).write.mode("append").text(f"{folder}/text")
    return table
