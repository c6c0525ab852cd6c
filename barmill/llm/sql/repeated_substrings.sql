-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS place,
        unnest([md5(array_to_string(words[i:i + 34], ' ')) FOR i IN range(1, len(words) - 33)]) AS content
    FROM document_words
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM document_words)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
