WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingle AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM worded, unnest(range(1, greatest(len(words) - 2, 2))) places(place)
    WHERE len(words) > 0
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingle USING (doc_id)
    GROUP BY doc_id
), link AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingle x JOIN shingle y USING (shingle) GROUP BY ALL)
    JOIN sized x ON x.doc_id = a
    JOIN sized y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN link ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sized JOIN reachable USING (doc_id)
GROUP BY ALL
