-- Per-area living-with-parents shares for every release in the microdata.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE true
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
),
relationship_labels AS (
    SELECT survey, year, val_min, val_label FROM var_dictionary
    WHERE var_code = 'RELSHIPP'
    QUALIFY row_number() OVER (PARTITION BY survey, year, var_code, val_min ORDER BY row_id) = 1
),
classified AS (
    SELECT p.survey, p.year, p.STATE, p.PUMA, p.PWGTP,
        CASE WHEN l.val_label IN ('Biological son or daughter', 'Adopted son or daughter',
                                  'Stepson or stepdaughter', 'Grandchild',
                                  'Son-in-law or daughter-in-law', 'Foster child')
             THEN 'lives_with_parents' ELSE 'does_not_live_with_parents' END AS status,
        CASE WHEN p.AGEP BETWEEN 18 AND 24 THEN '18_24'
             WHEN p.AGEP BETWEEN 25 AND 29 THEN '25_29'
             WHEN p.AGEP BETWEEN 30 AND 39 THEN '30s'
             WHEN p.AGEP BETWEEN 40 AND 49 THEN '40s'
             WHEN p.AGEP BETWEEN 50 AND 59 THEN '50s'
             WHEN p.AGEP BETWEEN 60 AND 69 THEN '60s'
             WHEN p.AGEP >= 70 THEN '70_plus' END AS age_group
    FROM current_rows p
    LEFT JOIN relationship_labels l ON l.survey = p.survey AND l.year = p.year AND l.val_min = p.RELSHIPP
    WHERE p.TYPEHUGQ = '1' AND p.SCH = '1' AND p.AGEP BETWEEN 18 AND 200
),
named AS (
    SELECT c.*, n.ST_NAME20 AS STATE_NAME, regexp_replace(n.NAMELSAD20, ' PUMA', '') AS PUMA_NAME
    FROM classified c
    LEFT JOIN area_boundaries n ON n.STATEFP20 = c.STATE AND n.PUMACE20 = c.PUMA
)
SELECT survey, year, PUMA_NAME, PUMA, STATE_NAME, STATE, age_group,
       coalesce(CAST(sum(CASE WHEN status = 'does_not_live_with_parents' THEN PWGTP ELSE 0 END) AS BIGINT) / NULLIF(CAST(sum(PWGTP) AS BIGINT), 0), 0.0) AS does_not_live_with_parents,
       coalesce(CAST(sum(CASE WHEN status = 'lives_with_parents' THEN PWGTP ELSE 0 END) AS BIGINT) / NULLIF(CAST(sum(PWGTP) AS BIGINT), 0), 0.0) AS lives_with_parents
FROM named
GROUP BY survey, year, STATE, PUMA, STATE_NAME, PUMA_NAME, age_group
