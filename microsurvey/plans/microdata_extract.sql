-- Current owners aged 18 to 64 of release acs1 2023 in states 06 and 48.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT SERIALNO, SPORDER, STATE, PUMA, WGTP, PWGTP, TEN, BLD, VALP, AGEP
FROM current_rows
WHERE STATE IN ('06', '48') AND TEN IN ('1', '2') AND AGEP BETWEEN 18 AND 64
