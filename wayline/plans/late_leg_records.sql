-- Legs behind the watermark: in recording order (recorded_at, leg_id), a leg whose
-- ts is more than one hour before the largest ts recorded earlier.
WITH t AS (SELECT DISTINCT leg_id, prod_id, src, dst, ts, recorded_at FROM legs),
o AS (
  SELECT *, max(ts) OVER (ORDER BY recorded_at, leg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 HOUR AS watermark
  FROM t
)
SELECT leg_id, prod_id, src, dst, ts, recorded_at, watermark FROM o WHERE ts < watermark
