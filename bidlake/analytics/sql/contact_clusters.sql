WITH RECURSIVE links AS (
    SELECT DISTINCT email, nullif(regexp_extract(regexp_replace(contact_phone, '[^0-9]', '', 'g'), '^.{10}$'), '') AS phone
    FROM feed WHERE email IS NOT NULL
),
neighbours AS (SELECT DISTINCT a.email AS here, b.email AS there FROM links a JOIN links b USING (phone)),
reached AS (
    SELECT email, email AS other FROM links
    UNION
    SELECT email, there FROM reached JOIN neighbours ON other = here
)
SELECT email, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY email
