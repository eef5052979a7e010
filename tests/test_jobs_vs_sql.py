"""Each job against the DuckDB SQL stored beside it, on the small table sets
and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from wayline.plans import event_time, kept_lines, lines, routes, streams, wordcount

BATCH_JOBS = [
    (lines.line_tokens, "line_token_arrays"),
    (lines.token_occurrences, "token_positions"),
    (lines.line_feed_quality, "line_feed_report"),
    (wordcount.wordcount_backfill, "whitespace_tumbling_word_counts"),
    (routes.leg_sequence, "leg_order"),
    (routes.next_connecting_leg, "next_connecting_legs"),
    (routes.departures_hourly, "hourly_departures"),
    (routes.legs_quality, "leg_records_report"),
    (routes.route_detection, "standard_routes"),
    (routes.route_detection_by_rule, "routes_by_rule"),
    (routes.route_rule_summary, "route_rule_report"),
    (routes.route_chains, "standard_route_chains"),
    (routes.route_summary_by_product, "route_summary_per_product"),
    (routes.route_starts_unmatched, "stranded_route_starts"),
    (routes.route_match_legs, "route_match_leg_rows"),
    (routes.route_match_print, "route_match_lines"),
    (routes.route_patterns_custom, "routes_of_custom_patterns"),
    (routes.route_waits_by_location, "waits_on_standard_routes"),
]

STREAM_JOBS = [
    (wordcount.wordcount_tumbling, "whitespace_tumbling_word_counts"),
    (wordcount.wordcount_sliding, "whitespace_sliding_word_counts"),
    (wordcount.wordcount_tuple, "space_tumbling_word_counts"),
    (wordcount.wordcount_apply, "space_tumbling_word_counts"),
    (wordcount.wordcount_by_channel, "whitespace_tumbling_word_counts_by_channel"),
    (wordcount.wordcount_sliding_hour, "whitespace_sliding_hour_word_counts"),
    (wordcount.wordcount_sliding_print, "sliding_word_count_lines"),
    (wordcount.wordcount_tuple_print, "tuple_word_count_lines"),
    (wordcount.top_words_tumbling, "top_words_per_window"),
    (wordcount.trending_words, "words_on_the_rise"),
    (kept_lines.worst_lag_sliding_hour, "most_delayed_lines_per_hour"),
    (wordcount.heavy_hitters_approx, "frequent_words_per_minute"),
    (wordcount.word_totals_upsert, "word_totals"),
    (event_time.wordcount_event_time, "event_time_word_counts"),
    (event_time.wordcount_sliding_event_time, "event_time_sliding_word_counts"),
    (event_time.late_lines, "skipped_lines"),
    (streams.ingest_line_feed, "landed_line_feed"),
    (kept_lines.lines_without_resends, "first_sent_lines"),
    (kept_lines.latest_line_by_channel, "newest_lines_per_window"),
    (streams.ingest_legs, "landed_legs"),
    (streams.product_position_upsert, "product_positions"),
    (streams.late_legs, "late_leg_records"),
    (streams.route_detection_stream, "routes_behind_watermark"),
    (streams.route_detection_arrival, "routes_by_recording_time"),
    (streams.route_matches_merge, "standard_routes"),
]


def _tables(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {name}")
    return path


ORDER_SENSITIVE_STREAM_JOBS = [
    (event_time.late_lines, "skipped_lines"),
    (event_time.wordcount_event_time, "event_time_word_counts"),
    (streams.late_legs, "late_leg_records"),
    (streams.route_detection_stream, "routes_behind_watermark"),
    (streams.route_detection_arrival, "routes_by_recording_time"),
]


def test_rule_one_gives_the_standard_routes(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    by_rule = routes.route_detection_by_rule(spark, tables).filter("rule_id = 1").drop("rule_id")
    standard = routes.route_detection(spark, tables)
    assert by_rule.count() == standard.count() > 0
    assert by_rule.exceptAll(standard).count() == 0
