-- One row per whitespace-split token with its 0-based position in the line.
WITH arrays AS (SELECT line_id, received_at, channel, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS toks FROM line_feed)
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS word, received_at, channel
FROM arrays
