-- Routes of every pattern in route_patterns: as for route_rules, but start, middle and
-- end legs must also satisfy the pattern's carriers, and only the last leg may arrive
-- at a location to avoid.
WITH RECURSIVE p AS MATERIALIZED (
  SELECT *, row_number() OVER () AS n FROM route_patterns
), o AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY prod_id ORDER BY t, leg_id) AS pos
  FROM (SELECT DISTINCT leg_id, prod_id, src, dst, ts AS t, carrier FROM legs)
), fit AS MATERIALIZED (
  SELECT p.n, o.prod_id, o.pos, o.src, o.dst, o.leg_id, o.t, p.destination,
         on_way AND (start_carriers IS NULL OR coalesce(list_contains(start_carriers, carrier), false)) AS starts,
         on_way AND (middle_carriers IS NULL OR coalesce(list_contains(middle_carriers, carrier), false)) AS passes,
         o.dst = p.destination AND (end_carriers IS NULL OR coalesce(list_contains(end_carriers, carrier), false)) AS ends
  FROM o, p, LATERAL (SELECT avoid IS NULL OR NOT coalesce(list_contains(avoid, o.dst), false) AS on_way)
), hop AS MATERIALIZED (
  SELECT b.n, a.prod_id, a.pos, min(b.pos) FILTER (b.passes) AS next_pos, min(b.pos) FILTER (b.ends) AS end_pos
  FROM o a JOIN fit b ON b.prod_id = a.prod_id AND b.src IS NOT DISTINCT FROM a.dst AND b.pos > a.pos
  WHERE b.passes OR b.ends
  GROUP BY b.n, a.prod_id, a.pos
), chain AS (
  SELECT p.n, p.pattern_id, p.min_middle, p.within_ms, f.prod_id, f.leg_id AS start_leg_id, f.t AS start_t, f.pos,
         0 AS step, []::BIGINT[] AS ids
  FROM fit f JOIN p ON f.n = p.n AND f.src = p.origin WHERE f.starts
  UNION ALL
  SELECT c.n, c.pattern_id, c.min_middle, c.within_ms, c.prod_id, c.start_leg_id, c.start_t, m.pos, c.step + 1,
         list_append(c.ids, m.leg_id)
  FROM chain c JOIN hop h ON h.n = c.n AND h.prod_id = c.prod_id AND h.pos = c.pos
               JOIN o m ON m.prod_id = c.prod_id AND m.pos = h.next_pos
  WHERE m.t < c.start_t + to_milliseconds(c.within_ms)
)
SELECT c.pattern_id, c.prod_id, c.start_leg_id, e.leg_id AS end_leg_id, c.step::INTEGER AS n_middle,
       c.start_t AS start_ts, e.t AS end_ts, c.ids AS middle_leg_ids
FROM chain c JOIN hop h ON h.n = c.n AND h.prod_id = c.prod_id AND h.pos = c.pos
             JOIN o e ON e.prod_id = c.prod_id AND e.pos = h.end_pos
WHERE c.step >= c.min_middle AND e.t < c.start_t + to_milliseconds(c.within_ms)
