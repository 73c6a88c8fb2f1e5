-- Each document's log10 probability by add-one counts of the tokens that are not held out. The end is the empty word.
WITH tokens AS (
    SELECT doc_id, crc32_of_text(doc_id::VARCHAR) % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM ${lower_case_documents}
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (train_tokens + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
