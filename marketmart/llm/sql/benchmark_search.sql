-- The ten documents with the highest integer BM25 score for each benchmark item.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
counts AS (
    SELECT kind, id, term, count(*) AS tf
    FROM texts, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS found(term)
    GROUP BY ALL
),
postings AS (SELECT id AS doc_id, term, tf FROM counts WHERE kind = 'document'),
totals AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings),
norms AS (
    SELECT doc_id, 10 + 90 * sum(tf) * n_documents // n_terms AS m
    FROM postings, totals GROUP BY doc_id, n_documents, n_terms
),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings, totals GROUP BY term, n_documents
),
scores AS (
    SELECT id AS item_id, doc_id,
           CAST(sum(w * (1000000000 * p.tf // (1000 * p.tf + 8 * m))) AS BIGINT) AS score
    FROM counts JOIN postings p USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    WHERE kind = 'item' GROUP BY ALL
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
