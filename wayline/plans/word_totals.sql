-- Running totals per whitespace-split word over the whole line feed.
WITH tokens AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed
)
SELECT word, count(*)::BIGINT AS count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM tokens GROUP BY word
