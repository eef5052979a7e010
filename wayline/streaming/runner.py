"""Run a streaming job into a table, with a checkpoint, until input ends.

``run_stream`` starts a query on the ``availableNow`` trigger: it reads what
the source holds, commits every micro-batch to the checkpoint and stops.
Started again with the same checkpoint it resumes after the last committed
batch, so each input row is processed exactly once across stops.

Windows in append mode are emitted when the watermark passes their end, and
a watermark only moves when data arrives.  A bounded replay therefore ends
with an end-of-input marker: one row stamped far in the future in a control
folder that is read as a second source.  It moves the watermark past every
open window, so they are all emitted; jobs drop the marker with
``drop_end_marker`` right after setting the watermark.

The optimizer runs a filter that does not read the event-time column before
the watermark.  The marker's other fields are null, so such filters must let
null rows through (``reason IS NULL`` does; ``channel = 'x'`` would not).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.session import run_dir
from wayline.sources.tables import stream_table

# Rows stamped at or after this instant are end-of-input markers.
END_OF_INPUT = dt.datetime(9000, 1, 1)


def before_end(time_col: str) -> Column:
    """True for data rows, false for the end-of-input marker.  The condition
    reads the event-time column, so the optimizer keeps it above the
    watermark and the marker still advances the watermark."""
    return F.col(time_col) < F.lit(END_OF_INPUT).cast("timestamp")


def drop_end_marker(df: DataFrame, time_col: str) -> DataFrame:
    return df.filter(before_end(time_col))


@dataclass
class StreamRun:
    """Folders of one streaming job run: output table, checkpoint and the
    control folder that receives the end-of-input marker."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    @classmethod
    def new(cls, spark: SparkSession, name: str) -> "StreamRun":
        return cls(run_dir(spark, name))


def _marker_row(schema: T.StructType) -> tuple:
    """Every timestamp at the end of input, every other field null."""
    return tuple(
        END_OF_INPUT if isinstance(field.dataType, T.TimestampType) else None for field in schema.fields
    )


def source_with_end_marker(
    spark: SparkSession,
    path: str,
    schema: str,
    run: StreamRun,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The file stream at ``path`` plus the run's control folder as one
    stream.  The control folder starts empty."""
    struct = spark.createDataFrame([], schema).schema
    spark.createDataFrame([], struct).write.mode("ignore").parquet(run.control)
    columns = struct.fieldNames()
    data = stream_table(spark, path, schema, max_files_per_trigger).select(*columns)
    control = stream_table(spark, run.control, schema).select(*columns)
    return data.unionByName(control)


def end_input(spark: SparkSession, run: StreamRun, schema: str) -> None:
    """Drop the end-of-input marker into the run's control folder."""
    struct = spark.createDataFrame([], schema).schema
    spark.createDataFrame([_marker_row(struct)], struct).write.mode("append").parquet(run.control)


Writer = Callable[[DataFrame, int], None]


def run_stream(
    result: DataFrame,
    run: StreamRun,
    output_mode: str = "append",
    foreach_batch: Writer | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> None:
    """Run ``result`` on the availableNow trigger until the source is drained.

    Writes to ``run.table`` in ``fmt`` (a file sink: exactly once through its
    commit log), or hands each micro-batch to ``foreach_batch`` (which must be
    idempotent per batch id).
    """
    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", run.table)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay(
    spark: SparkSession,
    name: str,
    source_path: str,
    schema: str,
    build: Callable[[DataFrame], DataFrame],
    output_mode: str = "append",
    foreach_batch: Callable[[StreamRun], Writer] | None = None,
    max_files_per_trigger: int | None = None,
    run: StreamRun | None = None,
) -> StreamRun:
    """Replay the stored stream at ``source_path`` through ``build`` into a
    table, then close every window with the end-of-input marker.

    Without a per-trigger file limit the source delivers every file in the
    first micro-batch, so the marker is dropped in beforehand and arrives in
    that same batch: one data batch and one closing batch.  With a limit the
    marker must come after the last file, so the replay runs twice.

    Returns the run, whose ``table`` folder holds the result.
    """
    run = run or StreamRun.new(spark, name)
    source = source_with_end_marker(spark, source_path, schema, run, max_files_per_trigger)
    result = build(source)
    writer = foreach_batch(run) if foreach_batch else None
    if max_files_per_trigger is None:
        end_input(spark, run, schema)
        run_stream(result, run, output_mode, writer)
        return run
    run_stream(result, run, output_mode, writer)
    end_input(spark, run, schema)
    run_stream(result, run, output_mode, writer)
    return run
