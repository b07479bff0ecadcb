WITH members AS (
    SELECT line_id, member.key AS column_name, json_extract_string(member.value, '$') AS value
    FROM landed, json_each(object) AS member
),
filled AS (SELECT * FROM members WHERE value IS NOT NULL)
SELECT * FROM filled
UNION ALL SELECT line_id, NULL, NULL FROM landed ANTI JOIN filled USING (line_id) WHERE object IS NOT NULL
UNION ALL SELECT DISTINCT NULL, column_name, NULL FROM members ANTI JOIN filled USING (column_name)
