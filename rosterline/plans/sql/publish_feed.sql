-- uses: feed_population, published_feed, span_record, publish_languages, publish_other_insurance
SELECT 'population' AS entity_name,
       count(*) AS rows_loaded,
       count(DISTINCT member_identifier) AS members
FROM feed_population SEMI JOIN published_feed USING (feed_code)
UNION ALL
SELECT 'published_span', count(*), count(DISTINCT member_identifier) FROM span_record
UNION ALL
SELECT 'published_language', count(*), count(DISTINCT member_identifier) FROM publish_languages
UNION ALL
SELECT 'published_other_insurance', count(*), count(DISTINCT member_identifier)
FROM publish_other_insurance
