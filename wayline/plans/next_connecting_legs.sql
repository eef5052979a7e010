-- Per leg, the first later leg of its product (in (ts, leg_id) order) departing
-- where it arrived, when that leg starts less than 24 hours later.
WITH t AS (SELECT DISTINCT leg_id, prod_id, src, dst, ts FROM legs),
nxt AS (
  SELECT a.leg_id, a.prod_id, a.ts,
         arg_min(b.leg_id, (b.ts, b.leg_id)) AS next_leg_id, min(b.ts) AS next_ts
  FROM t a LEFT JOIN t b ON b.prod_id = a.prod_id AND b.src IS NOT DISTINCT FROM a.dst
                         AND (b.ts > a.ts OR (b.ts = a.ts AND b.leg_id > a.leg_id))
  GROUP BY a.leg_id, a.prod_id, a.ts
)
SELECT leg_id, prod_id, CASE WHEN next_ts < ts + INTERVAL 24 HOUR THEN next_leg_id END AS next_leg_id FROM nxt
