-- The as-of day of the loads, which is also the reference date of the feeds.
SELECT DATE '2026-09-01' AS day
