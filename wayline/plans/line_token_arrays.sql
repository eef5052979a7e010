-- Token arrays of every line under the whitespace rule and the space rule.
SELECT line_id, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN [] ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens_ws, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN [] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS tokens_space FROM line_feed
