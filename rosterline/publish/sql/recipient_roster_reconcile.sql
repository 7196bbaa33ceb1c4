-- uses: active_feed, feed_population
WITH roster AS (
    SELECT DISTINCT feed_code, trim(member_id, ' ') AS member_identifier,
           (trim(plan_id, ' '), start_date) AS opening,
           if(end_date BETWEEN '1900-01-01' AND '2100-01-01', end_date, NULL) AS last_day
    FROM recipient_roster SEMI JOIN active_feed USING (feed_code)
    WHERE reference_date = '2026-09-01'
), published AS (
    SELECT DISTINCT feed_code, member_identifier,
           (benefit_plan_identifier, pub_start_date) AS opening,
           if(pub_end_date - 1 BETWEEN '1900-01-01' AND '2100-01-01', pub_end_date - 1, NULL)
               AS last_day
    FROM feed_population SEMI JOIN roster USING (feed_code)
), judged AS (
    SELECT feed_code, member_identifier, true AS is_published,
           (SELECT bool_or(r.last_day IS NOT DISTINCT FROM p.last_day) FROM roster r
            WHERE r.feed_code = p.feed_code AND r.member_identifier = p.member_identifier
              AND r.opening IS NOT DISTINCT FROM p.opening) AS same_end
    FROM published p
    UNION ALL
    SELECT feed_code, member_identifier, false,
           (SELECT bool_or(true) FROM published p
            WHERE r.feed_code = p.feed_code AND r.member_identifier = p.member_identifier
              AND r.opening IS NOT DISTINCT FROM p.opening)
    FROM roster r
), tally AS (
    SELECT feed_code, member_identifier,
           count(*) FILTER (is_published) AS published_spans,
           count(*) FILTER (NOT is_published) AS roster_spans,
           count(*) FILTER (is_published AND same_end) AS matched_spans,
           count(*) FILTER (is_published AND NOT same_end) AS wrong_end_spans,
           count(*) FILTER (is_published AND same_end IS NULL) AS missing_spans,
           count(*) FILTER (NOT is_published AND same_end IS NULL) AS extra_spans
    FROM judged
    GROUP BY ALL
)
SELECT feed_code, member_identifier,
       CASE WHEN roster_spans = 0 THEN 'NOT_ON_ROSTER'
            WHEN published_spans = 0 THEN 'NOT_PUBLISHED'
            WHEN published_spans = matched_spans AND roster_spans = matched_spans THEN 'MATCH'
            ELSE 'DIFFERENT' END AS outcome,
       COLUMNS('_spans$')
FROM tally
