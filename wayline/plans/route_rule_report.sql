-- Per rule of route_rules: legs starting its chains, its matches, products with a
-- match and the longest match (chains and matches as in routes_by_rule).
WITH RECURSIVE t AS (
  SELECT DISTINCT leg_id, prod_id, src, dst, ts AS t FROM legs
), o AS (
  SELECT *, row_number() OVER (PARTITION BY prod_id ORDER BY t, leg_id) AS pos FROM t
), hop AS (
  SELECT a.prod_id, a.pos, min(b.pos) AS next_pos
  FROM o a JOIN o b ON b.prod_id = a.prod_id AND b.src IS NOT DISTINCT FROM a.dst AND b.pos > a.pos
  GROUP BY a.prod_id, a.pos
), hop_to AS (
  SELECT a.prod_id, a.pos, b.dst AS destination, min(b.pos) AS end_pos
  FROM o a JOIN o b ON b.prod_id = a.prod_id AND b.src IS NOT DISTINCT FROM a.dst AND b.pos > a.pos
  WHERE b.dst IN (SELECT destination FROM route_rules)
  GROUP BY a.prod_id, a.pos, b.dst
), chain AS (
  SELECT r.rule_id, r.destination, r.min_middle, r.within_ms, o.prod_id, o.leg_id AS start_leg_id, o.t AS start_t,
         o.pos, 0 AS step, []::BIGINT[] AS ids
  FROM o JOIN route_rules r ON o.src = r.origin
  UNION ALL
  SELECT c.rule_id, c.destination, c.min_middle, c.within_ms, c.prod_id, c.start_leg_id, c.start_t, m.pos, c.step + 1,
         list_append(c.ids, m.leg_id)
  FROM chain c JOIN hop h ON h.prod_id = c.prod_id AND h.pos = c.pos
               JOIN o m ON m.prod_id = c.prod_id AND m.pos = h.next_pos
  WHERE m.t < c.start_t + to_milliseconds(c.within_ms)
), matches AS (
  SELECT c.rule_id, c.prod_id, c.start_leg_id, e.leg_id AS end_leg_id, c.step::INTEGER AS n_middle, c.start_t AS start_ts,
       e.t AS end_ts, c.ids AS middle_leg_ids
FROM chain c JOIN hop_to h ON h.prod_id = c.prod_id AND h.pos = c.pos AND h.destination = c.destination
             JOIN o e ON e.prod_id = c.prod_id AND e.pos = h.end_pos
WHERE c.step >= c.min_middle AND e.t < c.start_t + to_milliseconds(c.within_ms)
), starts AS (
  SELECT r.rule_id, count(*)::BIGINT AS n_starts FROM o JOIN route_rules r ON o.src = r.origin GROUP BY r.rule_id
)
SELECT r.rule_id, r.rule_name, coalesce(s.n_starts, 0)::BIGINT AS n_starts,
       count(m.rule_id)::BIGINT AS n_matches, count(DISTINCT m.prod_id)::BIGINT AS n_products,
       max(m.n_middle)::INTEGER AS max_middle
FROM route_rules r LEFT JOIN starts s USING (rule_id) LEFT JOIN matches m ON m.rule_id = r.rule_id
GROUP BY r.rule_id, r.rule_name, s.n_starts
