"""Reference DuckDB queries that define the expected output of some corpus jobs. Not designed to scale."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first FROM payloads),
marked AS (SELECT *, page_id > first AND strlen(payload) >= 100 AS revisits FROM originals)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, first, NULL) AS refers_to
FROM marked
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents UNION ALL SELECT item_id, text, true FROM benchmark
), worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, is_item, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT document.id, item.id AS item_id, unnest(range(document.start, document.start + document.size)) AS word_no
    FROM runs document JOIN runs item USING (run) WHERE item.is_item AND NOT document.is_item
), found AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item
"""
