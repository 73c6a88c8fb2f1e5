-- The components of the graph that links documents sharing 80% of their four-word shingles, from all pairs.
WITH RECURSIVE docs AS (
    SELECT doc_id, list_transform(
        words, lambda word: translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS words
    FROM ${document_words}
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start : start + 3], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 2, 2))) AS start FROM docs WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept, count(*) AS group_size
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, size
