"""Reference implementations of selected corpus queries in plain DuckDB SQL over the input tables.

The SQL is written for clarity rather than scale. The tests compare each query against its reference implementation.
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT own.vec_id, other.vec_id AS partner
    FROM usable own
    JOIN usable other ON own.label = other.label AND len(own.vector) = len(other.vector)
    WHERE own.vec_id <> other.vec_id AND list_cosine_similarity(own.vector, other.vector) >= 0.98
),
reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, partner FROM reachable JOIN links ON links.vec_id = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
"""

# The verdict is null when no rule matches, since those pages fall back to the tree model.
URL_RULINGS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
),
parsed AS (
    SELECT
        page_id,
        translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part.path AS path
    FROM parts
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

# Each iteration caps sources that exceed three epochs and redistributes the remaining budget.
MIX_TARGETS = r"""
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
),
passes(pass, per_weight) AS (
    SELECT 0, sum(source_size) / sum(weight) FROM sources
    UNION ALL
    SELECT
        pass + 1,
        (sum(source_size) - coalesce(sum(3 * source_size) FILTER (per_weight * weight > 3 * source_size), 0))
            / sum(weight) FILTER (per_weight * weight <= 3 * source_size)
    FROM passes
    JOIN sources ON pass < (SELECT count(*) FROM sources)
    GROUP BY pass
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM passes)) AS target
FROM sizes
JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
