"""A list of records as a bounded stream, in list order.

For trying out streaming jobs on records held in the program.  The offset is the
position in the list, so a stream that was stopped goes on with the next record.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class _Reader(SimpleDataSourceStreamReader):
    def __init__(self, records: list[tuple], per_batch: int) -> None:
        self.records, self.per_batch = records, per_batch

    def initialOffset(self) -> dict:
        return {"position": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = min(start["position"] + self.per_batch, len(self.records))
        return self.readBetweenOffsets(start, {"position": end}), {"position": end}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        # Spark copies the iterator, which a generator doesn't allow.
        return iter([(*self.records[i], i) for i in range(start["position"], end["position"])])

    def commit(self, end: dict) -> None:
        """Nothing to let go of: the list stays with the program."""


def stream_records(spark: SparkSession, records: Sequence[tuple], schema: str, per_batch: int = 1000, seq_col: str = "seq") -> DataFrame:
    """``records`` as a streaming DataFrame with their list position in ``seq_col``.

    A micro-batch holds ``per_batch`` records, so list order also holds between
    micro-batches.  A later call may pass a longer list to a stream that goes on.
    """
    held, fields = list(records), T.StructType.fromDDL(schema)

    class Records(DataSource):
        @classmethod
        def name(cls) -> str:
            return "record_list"

        def schema(self) -> T.StructType:
            return T.StructType([*fields, T.StructField(seq_col, T.LongType(), False)])

        def simpleStreamReader(self, schema: T.StructType) -> _Reader:
            return _Reader(held, per_batch)

    spark.dataSource.register(Records)
    return spark.readStream.format("record_list").load()
