SELECT * EXCLUDE (produced_at, sent_time) FROM feed_trades
