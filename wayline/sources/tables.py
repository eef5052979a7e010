"""Schemas and readers for the line feed, the leg records and route rules.

Tables are Parquet, either one file or a folder of files.  Batch readers use
``spark.read`` so Catalyst prunes columns and pushes filters into the scan.
Stream readers use the file source with a declared schema (a stream never
infers one), so new files dropped into the folder are picked up in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.session import path_is_dir

LINE_FEED_SCHEMA = (
    "line_id BIGINT, channel STRING, received_at TIMESTAMP, "
    "event_time TIMESTAMP, value STRING"
)
LEGS_SCHEMA = (
    "leg_id BIGINT, prod_id BIGINT, src STRING, dst STRING, ts TIMESTAMP, "
    "recorded_at TIMESTAMP, carrier STRING"
)
ROUTE_RULES_SCHEMA = (
    "rule_id BIGINT, origin STRING, destination STRING, min_middle INT, "
    "within_ms BIGINT, rule_name STRING"
)
ROUTE_PATTERNS_SCHEMA = (
    "pattern_id BIGINT, origin STRING, destination STRING, min_middle INT, within_ms BIGINT, "
    "start_carriers ARRAY<STRING>, middle_carriers ARRAY<STRING>, end_carriers ARRAY<STRING>, "
    "avoid ARRAY<STRING>, pattern_name STRING"
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_line_feed(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, LINE_FEED_SCHEMA)


def read_legs(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, LEGS_SCHEMA)


def read_route_rules(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, ROUTE_RULES_SCHEMA)


def read_route_patterns(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, ROUTE_PATTERNS_SCHEMA)


def stream_path(spark: SparkSession, path: str) -> str:
    """The file-source path for ``path``: a folder as is, a single file as a
    one-file glob (the file source lists folders and globs, not files)."""
    if path_is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def stream_line_feed(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table(spark, path, LINE_FEED_SCHEMA, **kw)


def stream_legs(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table(spark, path, LEGS_SCHEMA, **kw)
