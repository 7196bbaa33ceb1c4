-- Profiles every column of text_table, which the enclosing statement defines.
WITH profile AS (
    SELECT {
        'total_rows': count(*),
        'null_rows': count(*) - count(COLUMNS(*)),
        'blank_rows': count(if(trim(COLUMNS(*), ' ') = '', 1, NULL)),
        'padded_rows': count(if(trim(COLUMNS(*), ' ') NOT IN ('', COLUMNS(*)), 1, NULL)),
        'max_length': max(length(COLUMNS(*)))::int,
        'distinct_values': count(DISTINCT nullif(trim(COLUMNS(*), ' '), ''))
    } AS "\0"
    FROM text_table
)
SELECT column_name, unnest(figures)
FROM (UNPIVOT profile ON COLUMNS(*) INTO NAME column_name VALUE figures)
