"""DuckDB reference implementations of the corpus queries, where expressible in SQL."""

IDENTICAL_DOCUMENTS = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            CAST(list_dot_product(q.vector, c.vector) AS BIGINT) AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id)
    SELECT query_id,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20"""

# The verdict is null for URLs that fall through to the mined rules.
LISTED_URL_VERDICTS = """
    WITH listed(domain, prefix, verdict) AS (VALUES
        ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    parsed AS (
        SELECT row_number() OVER () AS page, page_id,
            if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
            regexp_extract(rest, '^[^/?#]*') AS written_host,
            translate(written_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                AS host,
            regexp_extract(rest[length(written_host) + 1:], '^[^?#]*') AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, verdict
    FROM parsed LEFT JOIN listed
        ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1"""
