-- Of lines with equal channel, producer stamp and text, the one that arrived first.
SELECT line_id, channel, received_at, event_time, value
FROM line_feed
QUALIFY row_number() OVER (PARTITION BY channel, event_time, value ORDER BY received_at, line_id) = 1
