"""Reading tables, and storing steps where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.session import run_dir

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _bound_batches(spark: SparkSession) -> None:
    """Bound what Spark hands to a Python worker at once by bytes, unless the session has its own bound.

    By rows alone, a batch of long texts takes hundreds of megabytes on both sides.
    """
    if not spark.sparkContext.getConf().contains(_BATCH_BYTES):
        spark.conf.set(_BATCH_BYTES, str(4 << 20))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    _bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    work before them is done once however often its result is used.
    """
    spark = df.sparkSession
    _bound_batches(spark)
    path = run_dir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
