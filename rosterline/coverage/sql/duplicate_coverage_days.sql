-- uses: continuous_coverage, identity_clusters, report_day
WITH covered AS (
    SELECT cluster_id, member_identifier,
           unnest(range(period_start, least(period_end, day), INTERVAL 1 DAY)) AS covered_on
    FROM continuous_coverage JOIN identity_clusters USING (member_identifier), report_day
    WHERE cluster_size > 1
)
SELECT cluster_id,
       count(DISTINCT member_identifier) AS covered_records,
       count(*) AS member_days,
       count(DISTINCT covered_on) AS person_days,
       member_days - person_days AS excess_days
FROM covered
GROUP BY cluster_id
HAVING excess_days > 0
