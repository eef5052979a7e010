-- Validation report of the line feed per channel.
WITH groups AS (
  SELECT channel, event_time, value, count(*) AS n FROM line_feed GROUP BY ALL
)
SELECT channel,
  sum(n)::BIGINT AS n_lines,
  coalesce(sum(n) FILTER (WHERE value = ''), 0)::BIGINT AS n_empty,
  coalesce(sum(n) FILTER (WHERE value <> '' AND regexp_full_match(value, '[ \t\n\x0B\f\r]+')), 0)::BIGINT AS n_blank,
  coalesce(sum(n) FILTER (WHERE contains(value, chr(9))), 0)::BIGINT AS n_tab,
  coalesce(sum(n) FILTER (WHERE value <> '' AND NOT regexp_full_match(value, '[ \t\n\x0B\f\r]+')
                   AND regexp_matches(value, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')), 0)::BIGINT AS n_edge_space,
  coalesce(sum(n) FILTER (WHERE regexp_matches(value, '[\x{00A0}\x{3000}\x{FEFF}]')), 0)::BIGINT AS n_other_space,
  coalesce(sum(n) FILTER (WHERE event_time IS NULL), 0)::BIGINT AS n_no_event_time,
  sum(n - 1)::BIGINT AS n_resent,
  max(length(value))::BIGINT AS max_chars
FROM groups GROUP BY channel
