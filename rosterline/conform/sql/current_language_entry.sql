-- uses: report_day
SELECT x.* FROM code_xwalk x, report_day WHERE xwalk_name = 'LANGUAGE' AND end_date > day
