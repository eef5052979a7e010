-- All legs that can be reached from each leg leaving a, with the number of legs so
-- far up to five, and the first arrival at h behind at least five legs.
WITH RECURSIVE t AS (
  SELECT DISTINCT leg_id, prod_id, src, dst, ts AS t FROM legs
), o AS (
  SELECT *, row_number() OVER (PARTITION BY prod_id ORDER BY t, leg_id) AS pos FROM t
), hop AS (
  SELECT a.prod_id, a.pos, b.pos AS next_pos, b.t AS next_t, b.dst IS NOT DISTINCT FROM 'h' AS at_end
  FROM o a JOIN o b ON b.prod_id = a.prod_id AND b.src IS NOT DISTINCT FROM a.dst AND b.pos > a.pos AND b.t < a.t + INTERVAL 24 HOUR
), reached AS (
  SELECT prod_id, leg_id AS start_leg_id, t AS start_t, pos, 1 AS n_legs FROM o WHERE src = 'a'
  UNION
  SELECT r.prod_id, r.start_leg_id, r.start_t, h.next_pos, least(r.n_legs + 1, 5)
  FROM reached r JOIN hop h ON h.prod_id = r.prod_id AND h.pos = r.pos AND h.next_t < r.start_t + INTERVAL 24 HOUR
), ends AS (
  SELECT r.prod_id, r.start_leg_id, r.start_t, min(h.next_pos) AS end_pos
  FROM reached r JOIN hop h ON h.prod_id = r.prod_id AND h.pos = r.pos AND h.at_end AND h.next_t < r.start_t + INTERVAL 24 HOUR
  WHERE r.n_legs = 5 GROUP BY ALL
)
SELECT e.prod_id, e.start_leg_id, e.start_t AS start_ts, o.leg_id AS end_leg_id, o.t AS end_ts
FROM ends e JOIN o ON o.prod_id = e.prod_id AND o.pos = e.end_pos
