-- Chains of first connecting legs to places that the chain hasn't touched; ~ stands for an unknown place.
WITH RECURSIVE t AS (
  SELECT DISTINCT leg_id, prod_id, coalesce(src, '~') AS src, coalesce(dst, '~') AS dst, ts AS t FROM legs
), o AS (
  SELECT *, row_number() OVER (PARTITION BY prod_id ORDER BY t, leg_id) AS pos FROM t
), chain AS (
  SELECT prod_id, leg_id AS start_leg_id, t AS start_t, pos, dst, 0 AS step, []::BIGINT[] AS ids, [src, dst] AS touched
  FROM o WHERE src = 'a' AND dst <> 'a'
  UNION ALL
  SELECT n.prod_id, n.start_leg_id, n.start_t, m.pos, m.dst, n.step + 1, list_append(n.ids, m.leg_id), list_append(n.touched, m.dst)
  FROM (
    SELECT c.*, (
      SELECT min(m.pos) FROM o m
      WHERE m.prod_id = c.prod_id AND m.src = c.dst AND m.pos > c.pos AND m.t < c.start_t + INTERVAL 24 HOUR AND NOT list_contains(c.touched, m.dst)
    ) AS next_pos FROM chain c
  ) n JOIN o m ON m.prod_id = n.prod_id AND m.pos = n.next_pos
), ends AS (
  SELECT c.*, (SELECT min(e.pos) FROM o e WHERE e.prod_id = c.prod_id AND e.src = c.dst AND e.dst = 'h' AND e.pos > c.pos) AS end_pos
  FROM chain c WHERE c.step >= 4 AND NOT list_contains(c.touched, 'h')
)
SELECT c.prod_id, c.start_leg_id, e.leg_id AS end_leg_id, c.step::INTEGER AS n_middle, c.start_t AS start_ts, e.t AS end_ts, c.ids AS middle_leg_ids
FROM ends c JOIN o e ON e.prod_id = c.prod_id AND e.pos = c.end_pos WHERE e.t < c.start_t + INTERVAL 24 HOUR
