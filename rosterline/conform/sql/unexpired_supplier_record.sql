-- uses: report_day
SELECT s.*
FROM supplier_history s, report_day
WHERE deleted_flag IS DISTINCT FROM 'Y' AND coalesce(version_exp_date, 'infinity') > day
