-- The words of each document that lie in a window of a benchmark item, and those items.
WITH texts AS (
    SELECT doc_id, NULL AS item, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
), split AS (
    SELECT row_number() OVER () AS row_no, doc_id, item, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT row_no, item, is_item, least(len(words), 13) AS width,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM placed
), wanted AS (
    SELECT DISTINCT item, width, next_words FROM ahead WHERE is_item AND len(next_words) = width
), hits AS (
    SELECT a.row_no, w.item, unnest(range(a.place, a.place + w.width)) AS place
    FROM ahead a
    JOIN (SELECT DISTINCT width FROM wanted) widths ON widths.width <= len(a.next_words)
    JOIN wanted w ON w.next_words = a.next_words[1:widths.width]
    WHERE NOT a.is_item
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(totals.n_hit, 0) AS n_hit,
       coalesce(totals.n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (row_no)
WHERE NOT is_item
