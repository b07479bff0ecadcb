WITH objects AS (
    SELECT coalesce(year(landed_at)::VARCHAR, 'undated') AS batch, object FROM landed WHERE object IS NOT NULL
),
members AS (
    SELECT batch, member.key AS field_name, count(*) FILTER (member.type <> 'NULL') AS cells
    FROM objects, json_each(object) AS member
    GROUP BY ALL
),
counted AS (
    SELECT batch, field_name, records, coalesce(cells, 0) AS filled
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT field_name) FROM members)) AS field_name
        FROM (SELECT batch, count(*) AS records FROM objects GROUP BY batch)
    )
    LEFT JOIN members USING (batch, field_name)
)
SELECT
    *,
    CASE sign(filled) - sign(lag(filled, 1, 0) OVER (PARTITION BY field_name ORDER BY batch))
        WHEN 1 THEN 'appeared'
        WHEN -1 THEN 'vanished'
    END AS change
FROM counted
