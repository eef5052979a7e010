-- Whitespace-split word counts per channel and 5-second tumbling arrival window.
WITH tokens AS (
  SELECT received_at, channel, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed
)
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS window_end,
       channel, word, count(*)::BIGINT AS count
FROM tokens GROUP BY ALL
