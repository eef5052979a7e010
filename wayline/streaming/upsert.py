"""Keyed tables kept current by micro-batches (upsert / merge).

A ``KeyedTable`` is a folder of Parquet snapshots, one per committed
micro-batch: ``v=<batch id>``.  Merging batch ``b`` reads the newest
snapshot older than ``b``, replaces or deletes the rows whose keys the batch
touches, and writes snapshot ``b`` with overwrite.  Running batch ``b`` again
after a restart therefore rewrites the same snapshot from the same base, so a
batch is never merged twice.  Readers take the newest complete snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession



class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/v=*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern) or []
        return sorted(int(st.getPath().getParent().getName()[2:]) for st in found)

    def snapshot(self, before: int | None = None) -> DataFrame:
        """The newest complete snapshot (older than batch ``before``)."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={versions[-1]}")

    def merge(self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Write snapshot ``batch_id``: the base snapshot without the keys in
        ``upserts`` (and in ``deletes``), plus ``upserts``."""
        base = self.snapshot(before=batch_id)
        touched = upserts.select(*self.keys)
        if deletes is not None:
            touched = touched.unionByName(deletes.select(*self.keys))
        kept = base.join(touched.distinct(), self.keys, "left_anti")
        result = kept.unionByName(upserts.select(*base.columns))
        result.write.mode("overwrite").parquet(f"{self.root}/v={int(batch_id)}")

    def replace_where(self, batch_id: int, scope: DataFrame, scope_cols: Sequence[str], rows: DataFrame) -> None:
        """Write snapshot ``batch_id``: the base snapshot without the rows whose
        ``scope_cols`` appear in ``scope``, plus ``rows`` (the recomputed
        contents of that scope)."""
        base = self.snapshot(before=batch_id)
        kept = base.join(scope.select(*scope_cols).distinct(), list(scope_cols), "left_anti")
        result = kept.unionByName(rows.select(*base.columns))
        result.write.mode("overwrite").parquet(f"{self.root}/v={int(batch_id)}")
