"""Independent DuckDB SQL implementations of some built-in reports, querying views named after the input tables."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE side = 'item' AND len(words) > 0),
passages AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size
          FROM texts WHERE side = 'document')),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE side = 'document'
"""

BACKOFF_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, w, lag(w) OVER text AS v, lag(w, 2) OVER text AS u, place
    FROM (SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place
          FROM (SELECT doc_id, regexp_extract_all(
                    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    '[^\x20\x09-\x0D]+') AS words FROM documents))
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
           count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS n1,
           count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS n2,
           count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS n3
    FROM tokens),
scored AS (
    SELECT doc_id, n1, n3, CASE
        WHEN n3 > 0 THEN n3 / lag(n2) OVER text
        WHEN n2 > 0 THEN pow(0.4, least(place, 3) - 2) * n2 / lag(n1) OVER text
        ELSE pow(0.4, least(place, 3) - 1) * greatest(n1, 0.4::DOUBLE) / n0 END AS score
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words, count(*) FILTER (n1 = 0) AS n_unknown,
       count(*) FILTER (n3 > 0) AS n_full_order, coalesce(sum(ln(score)), 0) AS log_score,
       exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
      FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
QUALIFY rank <= 10
"""

NORMALIZED_TURNS = """
SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
FROM conversations WHERE conv_id IS NOT NULL
"""

TURN_DIGESTS = f"""
SELECT conv_id, list(struct_pack(digest, size := length(text)) ORDER BY turn NULLS FIRST, digest) AS said
FROM (SELECT *, sha256(length(role) || ':' || role || text) AS digest FROM ({NORMALIZED_TURNS})) GROUP BY conv_id
"""

# Expects a ``spoken`` relation with the schema of ``TURN_DIGESTS``.
TRIE_NODES = """
WITH members AS (SELECT *, unnest(range(len(said) + 1)) AS depth FROM spoken),
nodes AS (
    SELECT said[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           count(DISTINCT said[depth + 1].digest) AS n_children,
           string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = len(said)) AS ends
    FROM members GROUP BY 1, 2),
subtrees AS (
    SELECT prefix[:above] AS prefix, count(*) FILTER (n_children = 0) AS n_leaves,
           sum((n_convs - 1) * coalesce(prefix[-1].size, 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes) GROUP BY 1)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, node.n_children, n_leaves,
       saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes node JOIN subtrees ON node.prefix = subtrees.prefix
LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:node.depth - 1]
"""

SHARED_PREFIXES = f"WITH spoken AS ({TURN_DIGESTS}) SELECT * FROM ({TRIE_NODES})"

# Expects a ``turns`` relation with the schema of ``NORMALIZED_TURNS``. ``state`` is the latest role's first letter.
MIN_COST_REPAIRS = r"""
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT *, left(role, 1) AS initial, row_number() OVER talk AS place,
           (lag(left(role, 1)) OVER talk || left(role, 1)) NOT IN ('su', 'ua', 'au') AS is_illegal
    FROM turns WINDOW talk AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text)),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN NOT regexp_matches(text, '[^\x20\x09-\x0D]') THEN 'blank'
                   WHEN place > min(place) OVER (PARTITION BY conv_id, role, text) THEN 'duplicate'
                   WHEN NOT regexp_matches(text, '[.!?][\x20\x09-\x0D]*$') THEN 'truncated' ELSE 'none' END AS fault
    FROM placed),
insertions AS MATERIALIZED (
    SELECT state, n, (IF(state = 'u', ['assistant:', 'user:'], ['user:', 'assistant:']))[:n] AS inserted,
           coalesce(left(inserted[-1], 1), state) AS reached, IF(reached = 'u', 'assistant', 'user') AS due
    FROM unnest(['', 's', 'u', 'a']) states(state), range(3) counts(n)),
faults AS MATERIALIZED (
    SELECT conv_id, count(place) AS place, coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps,
           count(*) FILTER (fault = 'blank') AS blank, count(*) FILTER (fault = 'duplicate') AS duplicate,
           count(*) FILTER (fault = 'truncated') AS truncated, count(*) FILTER (is_illegal) AS illegal
    FROM (SELECT DISTINCT conv_id FROM conversations WHERE conv_id IS NOT NULL) LEFT JOIN judged USING (conv_id)
    GROUP BY conv_id),
paths AS (
    SELECT conv_id, 0::BIGINT AS place, '' AS state, {cost: 0::BIGINT, audit: '', lines: []::VARCHAR[]} AS best
    FROM faults
    UNION ALL
    SELECT judged.conv_id, judged.place, CASE edit WHEN 'D' THEN reached WHEN 'K' THEN initial ELSE left(due, 1) END,
           min({cost: best.cost + 5 * n + IF(edit = 'D', 2, (edit = 'R')::INT + 5 * (fault = 'truncated')::INT),
                audit: best.audit || repeat('I', n) || edit,
                lines: best.lines || inserted || IF(edit = 'D', [], [IF(edit = 'K', role, due) || ':' || text])})
    FROM paths JOIN judged ON judged.conv_id = paths.conv_id AND judged.place = paths.place + 1
    JOIN insertions USING (state), unnest(['D', 'K', 'R']) edits(edit)
    WHERE edit = 'D' OR fault IN ('none', 'truncated')
          AND (edit = 'R' OR initial = left(due, 1) OR (initial = 's' AND reached = ''))
    GROUP BY 1, 2, 3),
finished AS (
    SELECT conv_id,
           min({cost: best.cost + 5 * n, audit: best.audit || repeat('I', n), lines: best.lines || inserted}) AS repair
    FROM paths JOIN faults USING (conv_id, place) JOIN insertions USING (state)
    WHERE reached IN ('', 'a') GROUP BY conv_id)
SELECT conv_id, gaps, blank, duplicate, truncated, illegal, repair.cost, repair.audit,
       sha256(coalesce(array_to_string(repair.lines, chr(10)), '')) AS repaired_sha256
FROM faults JOIN finished USING (conv_id)
"""

CONVERSATION_REPAIRS = (
    f"WITH turns AS ({NORMALIZED_TURNS}) SELECT * FROM ({MIN_COST_REPAIRS})"
)
