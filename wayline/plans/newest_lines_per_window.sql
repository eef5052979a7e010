-- Each channel's newest line by producer stamp in every 5-second window of arrival time.
SELECT make_timestamp(epoch_us(received_at) // 5000000 * 5000000) AS window_start,
       make_timestamp(epoch_us(received_at) // 5000000 * 5000000 + 5000000) AS window_end,
       channel, line_id, event_time, value
FROM line_feed
QUALIFY row_number() OVER (PARTITION BY window_start, channel ORDER BY event_time DESC NULLS LAST, line_id DESC) = 1
