-- uses: snapshot_size
SELECT reference_date, feed_code, span_rows AS rows_published, members,
       ((200 * span_rows + members) // nullif(2 * members, 0) * 0.01)::decimal(9, 2)
           AS spans_per_member,
       earliest_start, latest_end
FROM snapshot_size
