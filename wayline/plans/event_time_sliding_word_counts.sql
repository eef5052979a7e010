-- Whitespace-split word counts per 5-second window sliding every second by
-- producer time; a line counts in the windows that end after its watermark.
WITH ordered AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at, line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM line_feed
), placed AS (
  SELECT date_trunc('second', event_time) - to_seconds(i) AS window_start, m, value
  FROM ordered, range(5) r(i)
  WHERE event_time IS NOT NULL
), kept AS (
  SELECT * FROM placed WHERE m IS NULL OR window_start + INTERVAL 5 SECOND > m - INTERVAL 10 SECOND
), tokens AS (
  SELECT window_start, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM kept
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*)::BIGINT AS count
FROM tokens GROUP BY ALL
