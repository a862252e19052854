WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', run[1], run[2], run[3]) FOR run IN list_zip(w, w[2:], w[3:])[:greatest(len(w) - 2, sign(len(w)))]
    ]) AS shingles
    FROM words
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
