-- uses: span_record
WITH held AS (SELECT count(*) AS spans_held FROM span_record GROUP BY member_identifier)
SELECT spans_held, count(*) AS members FROM held GROUP BY ALL
