-- Whitespace-split word counts per 5-second window sliding every second.
WITH tokens AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed
)
SELECT date_trunc('second', received_at) - to_seconds(i) AS window_start,
       date_trunc('second', received_at) - to_seconds(i) + INTERVAL 5 SECOND AS window_end,
       word, count(*)::BIGINT AS count
FROM tokens, range(5) r(i) GROUP BY ALL
