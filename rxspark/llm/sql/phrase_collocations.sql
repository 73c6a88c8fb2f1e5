-- Each language's 2,000 strongest phrases of two to four words that occur 30 times or more.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS piece FROM ${lower_case_documents})
),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS start FROM pieces),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
frequent AS (
    SELECT lang, words[start : start + size - 1] AS words, count(*) AS f
    FROM starts, range(1, 5) AS sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL HAVING count(*) >= 30
),
absorbed AS (
    SELECT part.lang, part.words
    FROM frequent AS part
    JOIN (
        SELECT lang, f, words[start : start + size - 1] AS words
        FROM frequent, range(1, 4) AS starts(start), range(2, 4) AS sizes(size)
        WHERE size < len(words) AND start + size - 1 <= len(words)
    ) AS longer USING (lang, words)
    WHERE 100 * longer.f >= 80 * part.f
),
scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r,
        (2000000 * whole.f::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent ANTI JOIN absorbed USING (lang, words)) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[: k]
    JOIN frequent AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
