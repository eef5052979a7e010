-- Space-split word counts per 5-second tumbling window of arrival time.
WITH tokens AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN [] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM line_feed
)
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS window_end,
       word, count(*)::BIGINT AS count
FROM tokens GROUP BY ALL
