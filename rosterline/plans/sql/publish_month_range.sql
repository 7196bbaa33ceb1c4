WITH month AS (
    (WITH reference_day AS (SELECT DATE '2026-08-01' AS reference_date)
     FROM {monthly_snapshot given reference_day})
    UNION ALL
    (WITH reference_day AS (SELECT DATE '2026-09-01' AS reference_date)
     FROM {monthly_snapshot given reference_day})
    UNION ALL
    (WITH reference_day AS (SELECT DATE '2026-10-01' AS reference_date)
     FROM {monthly_snapshot given reference_day})
    UNION ALL
    (WITH reference_day AS (SELECT DATE '2026-11-01' AS reference_date)
     FROM {monthly_snapshot given reference_day})
), overlap AS (
    SELECT *,
           lag(members) OVER earlier AS previous_members,
           len(list_intersect(roster, lag(roster) OVER earlier)) AS stayed
    FROM month
    WINDOW earlier AS (ORDER BY reference_date)
)
SELECT reference_date, span_rows, members, language_rows, insurance_rows,
       if(previous_members IS NULL, NULL, members - stayed) AS members_added,
       previous_members - stayed AS members_dropped
FROM overlap
