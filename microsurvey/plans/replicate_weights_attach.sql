-- Current persons of release acs1 2023 with their household's replicate weights.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT p.SERIALNO, p.SPORDER, p.WGTP, p.PWGTP, r.WGTP_REP
FROM current_rows p
LEFT JOIN housing_replicates r ON r.survey = p.survey AND r.year = p.year AND r.SERIALNO = p.SERIALNO
