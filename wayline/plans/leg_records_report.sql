-- Validation report of the leg records per UTC day of ts.
WITH per_leg AS (
  SELECT leg_id, any_value(prod_id) AS prod_id, any_value(ts) AS ts, any_value(src) AS src, any_value(dst) AS dst,
         any_value(recorded_at) AS recorded_at, count(*) AS copies
  FROM legs GROUP BY leg_id
), ties AS (
  SELECT *, count(*) OVER (PARTITION BY prod_id, ts) AS n_same FROM per_leg
)
SELECT CAST(ts AS DATE) AS day, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_legs,
       (sum(copies) - count(*))::BIGINT AS n_repeats,
       count(*) FILTER (WHERE src IS NULL)::BIGINT AS n_null_src,
       count(*) FILTER (WHERE dst IS NULL)::BIGINT AS n_null_dst,
       count(*) FILTER (WHERE (src IS NOT NULL AND NOT regexp_full_match(src, '[a-t]'))
                          OR (dst IS NOT NULL AND NOT regexp_full_match(dst, '[a-t]')))::BIGINT AS n_bad_location,
       count(*) FILTER (WHERE recorded_at > ts + INTERVAL 1 HOUR)::BIGINT AS n_late,
       count(*) FILTER (WHERE n_same > 1)::BIGINT AS n_tied
FROM ties GROUP BY ALL
