-- The landed line feed: every input line once, unchanged.
SELECT line_id, channel, received_at, event_time, value FROM line_feed
