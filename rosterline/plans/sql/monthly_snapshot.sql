-- uses: snapshot_size, span_record
SELECT *, (SELECT coalesce(list(DISTINCT member_identifier), []) FROM span_record) AS roster
FROM snapshot_size
