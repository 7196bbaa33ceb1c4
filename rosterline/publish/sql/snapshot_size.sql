-- uses: published_feed, reference_day, span_record, publish_languages, publish_other_insurance
SELECT reference_day.reference_date, f.feed_code,
       count(member_identifier) AS span_rows,
       count(DISTINCT member_identifier) AS members,
       (SELECT count(*) FROM publish_languages l WHERE l.feed_code = f.feed_code) AS language_rows,
       (SELECT count(*) FROM publish_other_insurance i WHERE i.feed_code = f.feed_code)
           AS insurance_rows,
       min(member_benefit_plan_start_date) AS earliest_start,
       max(pub_end_date - 1) AS latest_end
FROM published_feed f
LEFT JOIN span_record USING (feed_code),
     reference_day
GROUP BY 1, 2
