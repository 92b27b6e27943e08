-- Each document's group of equal texts, in which the largest id stays.
SELECT
    doc_id,
    max(doc_id) OVER (PARTITION BY text) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM lowered_documents
