-- Whitespace-split word counts per 5-second tumbling window of arrival time.
-- A token list splits at each ASCII whitespace character after trailing
-- whitespace is removed; an empty line is one empty token, a blank line none.
WITH tokens AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed
)
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS window_end,
       word, count(*)::BIGINT AS count
FROM tokens GROUP BY ALL
