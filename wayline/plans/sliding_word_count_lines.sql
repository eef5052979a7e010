-- Sliding 5 s / 1 s whitespace word counts rendered as 'word : count'.
WITH tokens AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed
), counts AS (
  SELECT date_trunc('second', received_at) - to_seconds(i) AS window_start, word, count(*) AS n
  FROM tokens, range(5) r(i) GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word || ' : ' || n AS line FROM counts
