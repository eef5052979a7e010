"""Windows of a stream that are handed on once, when they close.

Every micro-batch first lands its rows.  Then all windows that have ended since the
last micro-batch are computed from the landed rows and written to the run's table.
A window has ended when the newest time seen lies behind its end; rows that carry
nothing but a time, such as ticks of a clock, move that time on, too, so windows
also close while a feed is idle.  No window waits in memory, and a window's rows may
have come in any number of micro-batches.

A row can still come after its window was written.  It isn't lost: that window is
written again, whole, and readers take the newest form.  ``delay`` keeps windows
open for longer, so that this is rare.

What was written by a micro-batch is replaced if the batch runs again after a
failure.  A run that is started again goes on with its open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.session import glob_exists
from wayline.streaming.batches import batch_folder, read_batches, write_batch
from wayline.streaming.runner import StreamRun, run_stream

# A task gets the words of about so many rows of a micro-batch, however large that is.
_TASK_ROWS = 250_000
_PARTITIONS = "spark.sql.shuffle.partitions"
_LEDGER = "batch BIGINT, first BIGINT, last BIGINT, closed BIGINT"


@dataclass
class _Ledger:
    """Up to which time windows are closed, and the times that recent micro-batches hold (microseconds)."""

    closed: int | None = None
    batches: list[tuple[int, int, int]] = field(default_factory=list)

    @staticmethod
    def path(run: StreamRun, batch_id: int | str) -> str:
        return f"{run.root}/ledger/b={batch_id}"

    @classmethod
    def before(cls, spark: SparkSession, run: StreamRun, batch_id: int | None = None) -> _Ledger:
        """The state after the newest micro-batch, or the newest before ``batch_id``."""
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(cls.path(run, "*/_SUCCESS"))
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        ids = [int(x.getPath().getParent().getName()[2:]) for x in found]
        earlier = [x for x in ids if batch_id is None or x < batch_id]
        if not earlier:
            return cls()
        rows = spark.read.schema(_LEDGER).parquet(cls.path(run, max(earlier))).collect()
        return cls(rows[0]["closed"], [(x["batch"], x["first"], x["last"]) for x in rows if x["batch"] is not None])

    def save(self, spark: SparkSession, run: StreamRun, batch_id: int) -> None:
        rows = [(*x, self.closed) for x in self.batches] or [(None, None, None, self.closed)]
        spark.createDataFrame(rows, _LEDGER).coalesce(1).write.mode("overwrite").parquet(self.path(run, batch_id))


@dataclass
class ClosingWindows:
    """How a stream's windows are computed.

    ``arrival`` is the time column of the stream.  ``land`` turns a micro-batch into
    the rows to keep, which have ``landed``'s columns, among them the timestamp
    ``time_col``; it may combine rows of one slide, which share all windows.  ``emit`` gets those rows once
    for each closing window that they fall in, with ``window_start`` and
    ``window_end`` added, and returns rows of schema ``result``, which keep both.  With
    ``slides``, it gets each row once and finds the windows itself; those that aren't
    due are left out afterwards.

    ``dealt_by`` names columns that ``emit`` groups by, besides the window.  Rows are
    shuffled by them before they are repeated for each sliding window, not after.
    """

    run: StreamRun
    arrival: str
    time_col: str
    size: int
    slide: int
    land: Callable[[DataFrame], DataFrame]
    landed: str
    emit: Callable[[DataFrame], DataFrame]
    result: str
    delay: int = 0
    slides: bool = False
    dealt_by: Sequence[str] = ()

    @property
    def _landed_table(self) -> str:
        return f"{self.run.root}/landed"

    def _windows(self, rows: DataFrame) -> DataFrame:
        """``rows`` once for each window that holds them."""
        rows = rows.repartition(*self.dealt_by) if self.dealt_by else rows
        own = F.window(self.time_col, f"{self.size} seconds", f"{self.slide} seconds")
        placed = rows.select(own.alias("_w"), *rows.columns)
        return placed.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rows.columns)

    def _emitted(self, rows: DataFrame, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The results of the windows that ``chosen`` keeps."""
        return chosen(self.emit(rows)) if self.slides else self.emit(chosen(self._windows(rows)))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest, n_rows = batch.agg(F.max(F.unix_micros(self.arrival)), F.count(F.lit(1))).first()
        # Spark doesn't choose the number of partitions in a stream.  The stream's own setting is back for its next micro-batch.
        chosen = spark.conf.get(_PARTITIONS)
        spark.conf.set(_PARTITIONS, str(max(int(chosen), -(-n_rows // _TASK_ROWS))))
        try:
            self._write(batch, batch_id, newest)
        finally:
            spark.conf.set(_PARTITIONS, chosen)

    def _write(self, batch: DataFrame, batch_id: int, newest: int | None) -> None:
        spark, second = batch.sparkSession, 1_000_000
        before = _Ledger.before(spark, self.run, batch_id)
        write_batch(self.land(batch), self._landed_table, batch_id)
        new = spark.read.schema(self.landed).parquet(batch_folder(self._landed_table, batch_id))
        at = F.unix_micros(self.time_col)
        first, last = new.agg(F.min(at), F.max(at)).first()
        ended = [before.closed, None if newest is None else newest - self.delay * second]
        closed = max((x for x in ended if x is not None), default=None)
        batches = before.batches + ([(batch_id, first, last)] if first is not None else [])

        due = F.unix_micros("window_end") <= F.lit(closed)
        if before.closed is not None:
            due = due & (F.unix_micros("window_end") > F.lit(before.closed))
        wanted = [x for x, _, to in batches if before.closed is None or to >= before.closed - self.size * second]
        late = None
        if before.closed is not None and first is not None and first < before.closed:
            late = self._windows(new.where(at < F.lit(before.closed))).where(F.unix_micros("window_end") <= F.lit(before.closed))
            late = late.select("window_start").distinct()
            write_batch(late, f"{self.run.root}/again", batch_id)
            late = spark.read.schema("window_start TIMESTAMP").parquet(batch_folder(f"{self.run.root}/again", batch_id))
            if late.isEmpty():
                late = None
        if closed is not None and (late is not None or closed != before.closed):
            if late is None:
                result = self._emitted(self._since(self._read(spark, wanted), before.closed), lambda x: x.where(due))
            else:
                # A window is either due for the first time or written again, never both.
                rows = read_batches(spark, self._landed_table, self.landed)
                result = self._emitted(rows, lambda x: x.where(due)).unionByName(self._emitted(rows, lambda x: x.join(late, "window_start", "left_semi")))
            write_batch(result, self.run.table, batch_id)
        # Later windows only need micro-batches that reach into them.
        batches = [x for x in batches if closed is None or x[2] >= closed - self.size * second]
        _Ledger(closed, batches).save(spark, self.run, batch_id)

    def _read(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return spark.createDataFrame([], self.landed)
        return spark.read.schema(self.landed).parquet(*[batch_folder(self._landed_table, x) for x in batch_ids])

    def _since(self, rows: DataFrame, closed: int | None) -> DataFrame:
        """The rows that lie in windows which end after ``closed``; others needn't be shuffled."""
        return rows if closed is None else rows.where(F.unix_micros(self.time_col) >= F.lit(closed - self.size * 1_000_000))

    def closed(self, spark: SparkSession) -> DataFrame:
        """All windows written so far, each in its newest form."""
        if not glob_exists(spark, f"{self.run.table}/batch=*/_SUCCESS"):
            return spark.createDataFrame([], self.result)
        rows = spark.read.schema(f"{self.result}, batch BIGINT").option("basePath", self.run.table).parquet(f"{self.run.table}/batch=*")
        again = f"{self.run.root}/again"
        if glob_exists(spark, f"{again}/batch=*/_SUCCESS"):
            newer = spark.read.schema("window_start TIMESTAMP, batch BIGINT").option("basePath", again).parquet(f"{again}/batch=*")
            newer = newer.groupBy("window_start").agg(F.max("batch").alias("newest"))
            rows = rows.join(newer, "window_start", "left").where("newest IS NULL OR batch >= newest")
        return rows.select(*[x.split()[0] for x in self.result.split(", ")])

    def closed_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The windows that one micro-batch wrote."""
        folder = batch_folder(self.run.table, batch_id)
        return spark.read.schema(self.result).parquet(folder) if glob_exists(spark, f"{folder}/_SUCCESS") else spark.createDataFrame([], self.result)

    def still_open(self, spark: SparkSession) -> DataFrame:
        """The windows not written yet, computed from what has come so far."""
        state = _Ledger.before(spark, self.run)
        rows = self._since(self._read(spark, [x for x, *_ in state.batches]), state.closed)
        return self._emitted(rows, lambda x: x if state.closed is None else x.where(F.unix_micros("window_end") > F.lit(state.closed)))

    def replay(self, lines: DataFrame) -> DataFrame:
        """Run the stream ``lines`` until its input ends, and return all windows.

        The last windows are still open then.  They are returned as they are, but not
        written, so a run that goes on later completes them.
        """
        run_stream(lines, self.run, foreach_batch=self.write)
        spark = lines.sparkSession
        return self.closed(spark).unionByName(self.still_open(spark))
