WITH names AS (
    SELECT DISTINCT ON (billed_entity_number)
        billed_entity_number AS number, billed_entity_state, lower(trim(billed_entity_name, ' ')) AS name
    FROM filings
    WHERE billed_entity_number IS NOT NULL AND billed_entity_name IS NOT NULL AND billed_entity_state IS NOT NULL
    ORDER BY published_at DESC, row_id DESC
),
sets AS (
    SELECT *, list_distinct(list_transform(range(1, length(name) - 1), lambda i: substring(name, i, 3))) AS trigrams
    FROM names WHERE length(name) >= 3
)
SELECT
    a.number AS number_a, b.number AS number_b, billed_entity_state,
    len(list_intersect(a.trigrams, b.trigrams)) / len(list_distinct(a.trigrams || b.trigrams)) AS similarity
FROM sets a JOIN sets b USING (billed_entity_state)
WHERE a.number < b.number AND similarity >= 0.8
