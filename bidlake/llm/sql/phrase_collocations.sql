WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
frequent AS (
    SELECT lang, phrase, count(*) AS a
    FROM (
        SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS phrase
        FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces)
    )
    GROUP BY ALL HAVING a >= 10
),
scored AS (
    SELECT DISTINCT ON (c.lang, c.phrase)
        c.lang, c.phrase, c.a, l.a AS l, r.a AS r,
        (1000000::HUGEINT * c.a * c.a // (l.a::HUGEINT * r.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS cut FROM frequent) c
    JOIN frequent l ON l.lang = c.lang AND l.phrase = c.phrase[1:cut]
    JOIN frequent r ON r.lang = c.lang AND r.phrase = c.phrase[cut + 1:]
    ORDER BY score, cut
),
nested AS (
    SELECT lang, phrase
    FROM (SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, a AS longer FROM frequent WHERE len(phrase) = 3)
    JOIN frequent USING (lang, phrase)
    WHERE 100 * longer >= 50 * a
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(scored.phrase, ' ')) AS rank,
    array_to_string(scored.phrase, ' ') AS phrase, a, l, r, n, score
FROM scored
ANTI JOIN nested USING (lang, phrase)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
