-- The ten most frequent whitespace-split words per 5-second arrival window;
-- ties go to the smaller word in code point order.
WITH tokens AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed
), counts AS (
  SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start, word, count(*)::BIGINT AS count
  FROM tokens GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank FROM counts
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, rank::INTEGER AS rank, word, count
FROM ranked WHERE rank <= 10
