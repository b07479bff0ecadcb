SELECT
    member.key AS field_name,
    CASE member.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS line_count,
    count(*) / (SELECT count(object) FROM landed) AS share,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM landed, json_each(object) AS member
GROUP BY 1, 2
