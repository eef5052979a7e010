WITH tokens AS (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS w,
           unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word
    FROM line_feed
), counts AS (
    SELECT w, word, count(*) AS n FROM tokens GROUP BY ALL
), rises AS (
    SELECT c.w, c.word, c.n, c.n - coalesce(p.n, 0) AS rise
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.w = c.w - INTERVAL 5 SECOND
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY w ORDER BY rise DESC, word) AS rank FROM rises WHERE rise > 0
)
SELECT w AS window_start, w + INTERVAL 5 SECOND AS window_end, rank::INTEGER AS rank, word, n AS count, rise FROM ranked WHERE rank <= 10
