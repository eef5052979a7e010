-- Words holding more than 1% of a one-minute arrival window's tokens.
WITH tokens AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed
), counts AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS window_start, word, count(*)::BIGINT AS n
  FROM tokens GROUP BY ALL
), totals AS (
  SELECT window_start, sum(n)::BIGINT AS n_tokens FROM counts GROUP BY ALL
)
SELECT c.window_start, c.window_start + INTERVAL 1 MINUTE AS window_end, t.n_tokens, c.word, c.n AS count_est
FROM counts c JOIN totals t USING (window_start) WHERE c.n > t.n_tokens * 0.01
