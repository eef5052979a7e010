"""Idempotent per-micro-batch writers for ``foreachBatch`` sinks.

Each micro-batch is written to its own folder ``batch=<id>`` with overwrite,
so a batch that is run again after a restart replaces its own output and
never doubles it.  Reading the table back drops the ``batch`` column.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.session import glob_exists


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch={int(batch_id)}"


def write_batch(
    df: DataFrame, table: str, batch_id: int, single_writer: bool = False, partition_by: str | None = None
) -> None:
    """Write one micro-batch's rows as Parquet, replacing an earlier attempt;
    ``partition_by`` names a column to lay out sub-folders by, so readers
    that filter on it skip the others."""
    out = df.coalesce(1) if single_writer else df
    if partition_by:
        # Few files for each value, however many tasks have rows of it.
        out = out.hint("rebalance", partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All micro-batch folders of ``table`` (older than ``before``) as one
    DataFrame with ``schema`` (empty when no batch wrote rows)."""
    if not glob_exists(spark, f"{table}/batch=*/_SUCCESS"):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.option("basePath", table).parquet(f"{table}/batch=*")
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df.drop("batch") if "batch" in df.columns else df


def last_batch(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Only the rows of the newest micro-batch of ``table`` (older than ``before``)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table}/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    ids = [int(x.getPath().getParent().getName()[6:]) for x in found]
    ids = [x for x in ids if before is None or x < before]
    return spark.read.schema(schema).parquet(batch_folder(table, max(ids))) if ids else spark.createDataFrame([], schema)


def carried_before(spark: SparkSession, root: str, batch_id: int):
    """The value ``carry`` saved by the newest micro-batch before
    ``batch_id`` (None if there is none): state that a ``foreachBatch``
    writer hands from one batch to the next, such as a running maximum."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/carried/b=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(int(st.getPath().getParent().getName()[2:]) for st in (fs.globStatus(pattern) or []))
    earlier = [b for b in found if b < batch_id]
    if not earlier:
        return None
    row = spark.read.parquet(f"{root}/carried/b={earlier[-1]}").first()
    return row["m"] if row else None


def carry(spark: SparkSession, root: str, batch_id: int, value, value_type: str = "TIMESTAMP") -> None:
    """Save ``value`` as the state after micro-batch ``batch_id`` (rewritten,
    not added to, when the batch runs again)."""
    spark.createDataFrame([(value,)], f"m {value_type}").write.mode("overwrite").parquet(
        f"{root}/carried/b={int(batch_id)}"
    )
