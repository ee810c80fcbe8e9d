-- Current persons of release acs1 2023 with both lists of replicate weights.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT c.SERIALNO, c.SPORDER, c.STATE, c.PUMA, c.WGTP, c.PWGTP, h.WGTP_REP, p.PWGTP_REP
FROM current_rows c
LEFT JOIN housing_replicates h ON h.survey = c.survey AND h.year = c.year AND h.SERIALNO = c.SERIALNO
LEFT JOIN person_replicates p ON p.survey = c.survey AND p.year = c.year AND p.SERIALNO = c.SERIALNO AND p.SPORDER = c.SPORDER
