-- uses: document_words
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(lower_words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM document_words
), shingled AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingled a JOIN shingled b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
