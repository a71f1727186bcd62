"""Reference implementations of selected queries in plain DuckDB SQL."""

EXACT_DEDUP = """
    SELECT
        doc_id,
        max(doc_id) OVER equal AS keep_id,
        count(*) OVER equal AS group_size,
        doc_id = max(doc_id) OVER equal AS kept,
        sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scored AS (
        SELECT
            asking.vec_id AS query_id,
            found.vec_id,
            list_dot_product(asking.vector, found.vector)::BIGINT AS score
        FROM vectors AS asking JOIN vectors AS found ON asking.vec_id <> found.vec_id
        WHERE asking.vec_id % 50 = 0
    )
    SELECT
        query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id,
        score
    FROM scored
    QUALIFY rank <= 5
"""
