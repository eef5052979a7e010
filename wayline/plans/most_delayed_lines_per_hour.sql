WITH lags AS (
    SELECT channel, line_id, received_at, epoch_us(received_at) - epoch_us(event_time) AS lag_us FROM line_feed WHERE event_time IS NOT NULL
), placed AS (
    SELECT *, unnest(range(0, 60)) AS back FROM lags
), windows AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, received_at) - back * INTERVAL 1 MINUTE AS w, * FROM placed
)
SELECT w AS window_start, w + INTERVAL 1 HOUR AS window_end, channel,
       arg_min(line_id, (-lag_us, line_id)) AS line_id, max(lag_us) / 1000000.0 AS lag_s
FROM windows GROUP BY w, channel
