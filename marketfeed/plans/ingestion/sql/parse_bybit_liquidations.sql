SELECT * FROM message_events WHERE exchange = 'bybit'
