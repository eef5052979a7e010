-- Waiting time per location between consecutive legs of the standard routes; two legs
-- are one stop, however many routes share them.
WITH RECURSIVE o AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY prod_id ORDER BY t, leg_id) AS pos
  FROM (SELECT DISTINCT leg_id, prod_id, src, dst, ts AS t FROM legs)
), hop AS MATERIALIZED (
  SELECT a.prod_id, a.pos, min(b.pos) AS next_pos, min(b.pos) FILTER (b.dst = 'h') AS end_pos
  FROM o a JOIN o b ON b.prod_id = a.prod_id AND b.src IS NOT DISTINCT FROM a.dst AND b.pos > a.pos
  GROUP BY a.prod_id, a.pos
), chain AS (
  SELECT prod_id, t AS start_t, pos, 0 AS step, [pos] AS path FROM o WHERE src = 'a'
  UNION ALL
  SELECT c.prod_id, c.start_t, m.pos, c.step + 1, list_append(c.path, m.pos)
  FROM chain c JOIN hop h ON h.prod_id = c.prod_id AND h.pos = c.pos
               JOIN o m ON m.prod_id = c.prod_id AND m.pos = h.next_pos
  WHERE m.t < c.start_t + INTERVAL 24 HOUR
), routes AS (
  SELECT c.prod_id, list_append(c.path, e.pos) AS path
  FROM chain c JOIN hop h ON h.prod_id = c.prod_id AND h.pos = c.pos
               JOIN o e ON e.prod_id = c.prod_id AND e.pos = h.end_pos
  WHERE c.step >= 4 AND e.t < c.start_t + INTERVAL 24 HOUR
), stops AS (
  SELECT DISTINCT prod_id, path[i] AS pos, path[i + 1] AS then_pos
  FROM (SELECT prod_id, path, unnest(range(1, len(path))) AS i FROM routes)
)
SELECT a.dst AS location, count(*) AS n_stops, count(DISTINCT s.prod_id) AS n_products,
       sum(epoch_us(b.t) - epoch_us(a.t))::DOUBLE / count(*) / 1e6 AS mean_wait_s,
       max(epoch_us(b.t) - epoch_us(a.t)) / 1e6 AS max_wait_s
FROM stops s JOIN o a ON a.prod_id = s.prod_id AND a.pos = s.pos JOIN o b ON b.prod_id = s.prod_id AND b.pos = s.then_pos
GROUP BY a.dst
