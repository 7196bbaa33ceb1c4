-- uses: report_day
SELECT day AS reference_date FROM report_day
