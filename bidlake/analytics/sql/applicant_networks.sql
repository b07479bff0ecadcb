WITH RECURSIVE links AS (
    SELECT DISTINCT billed_entity_number AS applicant, email FROM feed WHERE billed_entity_number IS NOT NULL
),
neighbours AS (SELECT DISTINCT a.applicant AS here, b.applicant AS there FROM links a JOIN links b USING (email)),
-- A network's least number is below all of its neighbours, so only such numbers need to spread.
reached AS (
    SELECT applicant, applicant AS origin FROM links
    WHERE applicant NOT IN (SELECT here FROM neighbours WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN neighbours ON applicant = here
),
members AS (SELECT applicant, min(origin) AS network_id FROM reached GROUP BY applicant)
SELECT applicant AS billed_entity_number, network_id, network_size, network_contacts
FROM members
JOIN (
    SELECT network_id, count(DISTINCT applicant) AS network_size, count(DISTINCT email) AS network_contacts
    FROM members JOIN links USING (applicant) GROUP BY network_id
) USING (network_id)
