-- Whitespace-split word counts per 5-second window of producer time, over
-- lines whose window was still open when they arrived.
WITH ordered AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at, line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM line_feed
), kept AS (
  SELECT * FROM ordered
  WHERE event_time IS NOT NULL
    AND (m IS NULL OR time_bucket(INTERVAL 5 SECOND, event_time) + INTERVAL 5 SECOND > m - INTERVAL 10 SECOND)
), tokens AS (
  SELECT event_time, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM kept
)
SELECT time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 5 SECOND, event_time) + INTERVAL 5 SECOND AS window_end,
       word, count(*)::BIGINT AS count
FROM tokens GROUP BY ALL
