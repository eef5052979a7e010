-- Distinct legs departing each location per one-hour window of ts.
WITH t AS (SELECT DISTINCT leg_id, prod_id, src, ts FROM legs)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       src, count(*)::BIGINT AS n_legs, count(DISTINCT prod_id)::BIGINT AS n_products
FROM t GROUP BY ALL
