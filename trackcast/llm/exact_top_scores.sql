-- For every twentieth embedding, the twenty highest inner products in whole 64ths, by brute force.
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT
        q.vec_id AS query_id,
        v.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, v.weights)]), 0) AS score
    FROM vectors AS q
    JOIN vectors AS v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 20
