-- Space-split 5 s tumbling word counts rendered as '(word,count)'.
WITH tokens AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN [] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM line_feed
), counts AS (
  SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start, word, count(*) AS n FROM tokens GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, '(' || word || ',' || n || ')' AS line FROM counts
