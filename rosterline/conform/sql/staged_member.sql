-- uses: member_version, report_day
SELECT v.* FROM member_version v, report_day WHERE holds_from <= day AND day < holds_until
