-- Each document's component among all pairs of documents whose 5-word shingles have a Jaccard similarity of 0.8.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start FROM worded WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS overlap
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT o.doc_id, other_id
    FROM overlapping AS o JOIN sizes AS a USING (doc_id) JOIN sizes AS b ON b.doc_id = other_id
    WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT r.doc_id, l.other_id FROM reached AS r JOIN links AS l ON l.doc_id = r.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
