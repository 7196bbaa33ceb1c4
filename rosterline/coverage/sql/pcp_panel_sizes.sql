-- uses: provider_assignment, continuous_coverage, report_day
WITH chosen AS (
    SELECT DISTINCT ON (member_identifier) *
    FROM provider_assignment JOIN continuous_coverage USING (member_identifier), report_day
    WHERE provider_relationship = 'PCP'
      AND effective_date <= day AND day < coalesce(expiration_date, 'infinity')
      AND period_start <= day AND day < coalesce(period_end, 'infinity')
    ORDER BY effective_date DESC
), panel AS (
    SELECT supplier_network_identifier, supplier_identifier,
           count(*) AS members,
           count(*) FILTER (auto_assigned_flag = 'Y') AS auto_assigned_members,
           count(DISTINCT supplier_location_identifier) AS locations
    FROM chosen
    WHERE starts_with(supplier_location_identifier, 'Pseudo') IS NOT TRUE
    GROUP BY ALL
)
SELECT *,
       members / sum(members) OVER network AS network_share,
       (rank() OVER (network ORDER BY members DESC))::int AS network_rank
FROM panel
WINDOW network AS (PARTITION BY supplier_network_identifier)
