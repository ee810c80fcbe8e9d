-- The current person table after every delivery is applied.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT SERIALNO, SPORDER, survey, year, STATE, PUMA, WGTP, PWGTP, TEN, BLD, VALP, AGEP, RELSHIPP, batch_id, delivered_at
FROM current_rows
