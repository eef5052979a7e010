-- Each product's distinct legs numbered in (ts, leg_id) order, with the previous
-- leg's destination and whether this leg departs from it.
WITH t AS (SELECT DISTINCT leg_id, prod_id, src, dst, ts FROM legs),
o AS (
  SELECT *, row_number() OVER w AS pos, lag(dst) OVER w AS prev_dst, lag(leg_id) OVER w AS prev_leg
  FROM t WINDOW w AS (PARTITION BY prod_id ORDER BY ts, leg_id)
)
SELECT leg_id, prod_id, pos::BIGINT AS pos, prev_dst,
       (prev_leg IS NOT NULL AND src IS NOT DISTINCT FROM prev_dst) AS connected
FROM o
