SELECT * FROM message_events
