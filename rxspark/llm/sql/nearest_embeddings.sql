-- The 20 largest inner products of every twentieth embedding, from all pairs.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_inner_product(asked.vector, offered.vector) AS score
    FROM usable AS asked
    JOIN usable AS offered ON asked.vec_id != offered.vec_id AND len(asked.vector) = len(offered.vector)
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
