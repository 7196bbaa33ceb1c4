WITH vector AS (
    SELECT vec_id, [floor(256 * x::double) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_inner_product(q.components, c.components)::bigint AS score
    FROM vector q, vector c
    WHERE q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
