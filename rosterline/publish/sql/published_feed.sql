-- uses: active_feed
SELECT feed_code, file_type FROM active_feed WHERE feed_code = 'MAIN_M'
