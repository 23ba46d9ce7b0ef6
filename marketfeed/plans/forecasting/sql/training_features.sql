SELECT * EXCLUDE (label_ts) FROM history_features WHERE isfinite(label)
