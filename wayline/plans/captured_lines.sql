-- Lines of each connection; text behind the last line feed is a line if there is any.
WITH reads AS (
    SELECT *, sum(length(data) - length(replace(data, chr(10), ''))) OVER (PARTITION BY conn_id ORDER BY read_id) AS ended
    FROM socket_reads
), texts AS (
    SELECT conn_id, string_split(string_agg(data, '' ORDER BY read_id), chr(10)) AS parts, max(read_id) AS last_read
    FROM socket_reads GROUP BY conn_id
), numbered AS (
    SELECT conn_id, last_read, len(parts) AS n, unnest(parts) AS value, generate_subscripts(parts, 1) AS k FROM texts
), finished AS (
    SELECT conn_id, k, regexp_replace(value, '\r$', '') AS value FROM numbered WHERE k < n
)
SELECT 'connection:' || f.conn_id AS channel, r.received_at, CAST(NULL AS TIMESTAMP) AS event_time, f.value
FROM finished f ASOF JOIN (SELECT conn_id, ended, arg_min(received_at, read_id) AS received_at FROM reads GROUP BY conn_id, ended) r
    ON f.conn_id = r.conn_id AND f.k <= r.ended
UNION ALL
SELECT 'connection:' || n.conn_id, r.received_at, NULL, n.value
FROM numbered n JOIN reads r ON r.conn_id = n.conn_id AND r.read_id = n.last_read
WHERE n.k = n.n AND n.value <> ''
