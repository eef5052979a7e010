"""Declared schemas and readers for the input tables, batch and stream."""

from wayline.sources.tables import (
    LEGS_SCHEMA,
    LINE_FEED_SCHEMA,
    ROUTE_RULES_SCHEMA,
    read_legs,
    read_line_feed,
    read_route_rules,
    stream_legs,
    stream_line_feed,
    stream_table,
    table_path,
)

__all__ = [
    "LEGS_SCHEMA",
    "LINE_FEED_SCHEMA",
    "ROUTE_RULES_SCHEMA",
    "read_legs",
    "read_line_feed",
    "read_route_rules",
    "stream_legs",
    "stream_line_feed",
    "stream_table",
    "table_path",
]
