-- Per product, legs de-duplicated by leg_id and ordered by (ts, leg_id); chains of
-- first connecting legs from every leg leaving a; a match per prefix of at least
-- four middle legs whose first later departure to h lies inside 24 hours.
WITH RECURSIVE t AS (
  SELECT DISTINCT leg_id, prod_id, src, dst, ts AS t FROM legs
), o AS (
  SELECT *, row_number() OVER (PARTITION BY prod_id ORDER BY t, leg_id) AS pos FROM t
), hop AS (
  SELECT a.prod_id, a.pos, min(b.pos) AS next_pos, min(b.pos) FILTER (WHERE b.dst = 'h') AS end_pos
  FROM o a JOIN o b ON b.prod_id = a.prod_id AND b.src IS NOT DISTINCT FROM a.dst
                   AND b.pos > a.pos AND b.t < a.t + INTERVAL 24 HOUR
  GROUP BY a.prod_id, a.pos
), chain AS (
  SELECT prod_id, leg_id AS start_leg_id, t AS start_t, pos, leg_id, src, dst, t, 0 AS step, []::BIGINT[] AS ids
  FROM o WHERE src = 'a'
  UNION ALL
  SELECT c.prod_id, c.start_leg_id, c.start_t, m.pos, m.leg_id, m.src, m.dst, m.t, c.step + 1, list_append(c.ids, m.leg_id)
  FROM chain c JOIN hop h ON h.prod_id = c.prod_id AND h.pos = c.pos
               JOIN o m ON m.prod_id = c.prod_id AND m.pos = h.next_pos
  WHERE m.t < c.start_t + INTERVAL 24 HOUR
), matches AS (
  SELECT c.prod_id, c.start_leg_id, e.leg_id AS end_leg_id, c.step::INTEGER AS n_middle, c.start_t, e.t AS end_t,
         c.ids AS middle_leg_ids, e.src AS end_src, e.dst AS end_dst
  FROM chain c JOIN hop h ON h.prod_id = c.prod_id AND h.pos = c.pos
               JOIN o e ON e.prod_id = c.prod_id AND e.pos = h.end_pos
  WHERE c.step >= 4 AND e.t < c.start_t + INTERVAL 24 HOUR
)
SELECT m.prod_id, m.start_leg_id, m.n_middle, CASE WHEN c.step = 0 THEN 'start' ELSE 'middle' END AS stage,
       c.step::INTEGER AS position, c.leg_id, c.src, c.dst, c.t AS ts
FROM matches m JOIN chain c ON c.prod_id = m.prod_id AND c.start_leg_id = m.start_leg_id AND c.step <= m.n_middle
UNION ALL
SELECT m.prod_id, m.start_leg_id, m.n_middle, 'end', (m.n_middle + 1)::INTEGER, m.end_leg_id, m.end_src, m.end_dst, m.end_t
FROM matches m
