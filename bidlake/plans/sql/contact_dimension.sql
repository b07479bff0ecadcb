SELECT email, name AS contact_name, applications, applicants, states, last_published_at
FROM (
    SELECT
        email,
        count(DISTINCT application_number) AS applications,
        count(DISTINCT billed_entity_number) AS applicants,
        count(DISTINCT billed_entity_state) AS states,
        max(published_at) AS last_published_at
    FROM records WHERE email IS NOT NULL GROUP BY email
)
LEFT JOIN (
    SELECT email, trim(contact_name, ' ') AS name FROM records WHERE name <> '' GROUP BY email, name
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY count(*) DESC, name) = 1
) USING (email)
