WITH marked AS (
    SELECT channel, received_at, line_id, value,
           coalesce(received_at - lag(received_at) OVER w >= INTERVAL 5 SECOND, true) AS begins
    FROM line_feed WINDOW w AS (PARTITION BY channel ORDER BY received_at, line_id)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY channel ORDER BY received_at, line_id ROWS UNBOUNDED PRECEDING) AS s FROM marked
), sessions AS (
    SELECT channel, s, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS n_lines FROM numbered GROUP BY channel, s
), tokens AS (
    SELECT channel, s, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM numbered
), words AS (
    SELECT channel, s, word, count(*) AS n FROM tokens GROUP BY ALL
), tops AS (
    SELECT channel, s, sum(n)::BIGINT AS n_tokens, count(*) AS n_words, arg_min(word, (-n, word)) AS top_word FROM words GROUP BY channel, s
)
SELECT channel, session_start, session_end, n_lines, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_words, 0) AS n_words, top_word
FROM sessions LEFT JOIN tops USING (channel, s)
