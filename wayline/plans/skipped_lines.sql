-- Lines the event-time word count skips: no producer stamp, or a 5-second
-- window that ended at or before the largest earlier stamp minus 10 s.
WITH ordered AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at, line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM line_feed
), marked AS (
  SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) AS window_start, m - INTERVAL 10 SECOND AS watermark
  FROM ordered
)
SELECT line_id, channel, received_at, event_time,
       CASE WHEN event_time IS NULL THEN 'no_event_time' ELSE 'late' END AS reason, window_start, watermark
FROM marked
WHERE event_time IS NULL OR window_start + INTERVAL 5 SECOND <= watermark
