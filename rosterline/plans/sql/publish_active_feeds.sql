-- uses: active_feed
WITH published_feed AS (SELECT feed_code, file_type FROM active_feed)
SELECT * EXCLUDE (reference_date) FROM {snapshot_size given published_feed}
