"""DuckDB statements of the corpus queries whose results SQL can state. The tests compare the two."""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
        FROM pages),
    typed AS (SELECT *, payload_bytes >= 1000 AND page_id < last_id AS revisits FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
           if(revisits, 'revisit', 'response') AS record_type, if(revisits, last_id, NULL) AS refers_to
    FROM typed"""

# What a search without any approximation finds; recall is measured against it.
EXACT_SIMILAR_EMBEDDINGS_SQL = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding::DOUBLE[]))
          AND (list_max(embedding) > 0 OR list_min(embedding) < 0)),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_cosine_similarity(query.vector, other.vector) AS score
        FROM usable AS query JOIN usable AS other ON query.vec_id != other.vec_id
        WHERE query.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5"""
