-- Whitespace-split word counts per one-hour window sliding every minute.
WITH tokens AS (
  SELECT date_trunc('minute', received_at) AS minute, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed
), per_minute AS (
  SELECT minute, word, count(*) AS n FROM tokens GROUP BY ALL
)
SELECT minute - to_minutes(i) AS window_start,
       minute - to_minutes(i) + INTERVAL 1 HOUR AS window_end,
       word, sum(n)::BIGINT AS count
FROM per_minute, range(60) r(i) GROUP BY ALL
