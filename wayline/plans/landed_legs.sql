-- The landed legs: one row per leg_id (repeated deliveries are exact copies).
SELECT DISTINCT leg_id, prod_id, src, dst, ts, recorded_at, carrier FROM legs
