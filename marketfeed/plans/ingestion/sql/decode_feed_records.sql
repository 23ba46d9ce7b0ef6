SELECT feed_partition, feed_offset, exchange, symbol, side, price, quantity, time_text, rejected
FROM decoded_records
