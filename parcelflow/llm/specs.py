"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_NEIGHBOURS_SQL = """
WITH integers AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(asked.vector, offered.vector)]), 0)::BIGINT
            AS score
    FROM integers AS asked JOIN integers AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""
