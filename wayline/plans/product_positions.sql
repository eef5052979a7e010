-- Per product, its number of distinct legs and its latest leg by (ts, leg_id).
WITH t AS (SELECT DISTINCT leg_id, prod_id, src, dst, ts FROM legs)
SELECT prod_id, count(*)::BIGINT AS n_legs,
       arg_max(leg_id, (ts, leg_id)) AS last_leg_id,
       (arg_max({'s': src}, (ts, leg_id))).s AS last_src,
       (arg_max({'d': dst}, (ts, leg_id))).d AS last_dst,
       max(ts) AS last_ts
FROM t GROUP BY prod_id
