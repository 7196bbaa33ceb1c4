-- uses: member_eligibility, span_eligibility, provider_eligibility
WITH any_assignment AS (
    SELECT feed_code, member_identifier, bool_or(COLUMNS('_ok$'))
    FROM provider_eligibility
    GROUP BY ALL
), verdict AS (
    UNPIVOT (
        SELECT feed_code, member_identifier, row_number() OVER () AS span, COLUMNS('_ok$')
        FROM span_eligibility
        JOIN member_eligibility USING (feed_code, member_identifier)
        JOIN any_assignment USING (feed_code, member_identifier)
    ) ON COLUMNS('_ok$') INTO NAME rule VALUE passed
), counted AS (
    SELECT *, count(*) FILTER (NOT passed) OVER (PARTITION BY span) AS failures FROM verdict
), line AS (
    SELECT feed_code, unnest([
        'coverage', 'window', 'plan', 'plan_exclusion', 'full_scope', 'soc',
        'status', 'county', 'hcp', 'deceased', 'newborn', 'duplicate', 'cin_extended',
        'wellrec_only', 'network', 'supplier', 'direct']) AS rule_name
    FROM active_feed
)
SELECT line.feed_code, rule_name,
       count(span) AS spans_tested,
       count(*) FILTER (NOT passed) AS spans_failed,
       count(DISTINCT member_identifier) FILTER (NOT passed) AS members_failed,
       count(*) FILTER (NOT passed AND failures = 1) AS spans_failed_only_here
FROM line
LEFT JOIN counted ON counted.feed_code = line.feed_code AND rule = rule_name || '_ok'
GROUP BY ALL
