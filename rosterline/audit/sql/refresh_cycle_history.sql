WITH numbered AS (
    SELECT *, count(*) FILTER (entity_name = 'hcp') OVER (ORDER BY run_identifier) AS cycle_number
    FROM load_run
)
SELECT cycle_number,
       min(run_identifier) AS first_run_identifier,
       min(started_at) AS started_at,
       date_diff('second', date_trunc('second', min(started_at)),
                 date_trunc('second', max(finished_at))) AS seconds,
       count(*) AS runs,
       (count(DISTINCT entity_name) FILTER (status_code = 'SUCCEEDED' AND entity_name IN (
           'hcp', 'member', 'span', 'address', 'language', 'ethnicity', 'identifier', 'contact',
           'provider', 'attribute', 'compliance_program', 'other_insurance', 'population',
           'published_span', 'published_language', 'published_other_insurance')))::int
           AS entities_loaded,
       CASE WHEN list_contains(list(status_code), 'FAILED') THEN 'FAILED'
            WHEN list_contains(list(status_code), 'ABANDONED') THEN 'ABANDONED'
            WHEN list_contains(list(status_code), 'RUNNING') THEN 'RUNNING'
            WHEN entities_loaded = 16 THEN 'COMPLETE'
            ELSE 'PARTIAL' END AS outcome,
       first(entity_name ORDER BY run_identifier) FILTER (status_code <> 'SUCCEEDED') AS stopped_at
FROM numbered
GROUP BY cycle_number
