-- uses: probed_day
SELECT source_table, column_name, day AS sentinel_value, count(*) AS row_count
FROM probed_day
WHERE day < '1900-01-01' OR day > '2100-01-01'
GROUP BY ALL
