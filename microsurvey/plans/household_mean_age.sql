-- Household means of person age and householder age on every member row.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT SERIALNO, SPORDER, AGEP,
       avg(AGEP) OVER (PARTITION BY SERIALNO) AS hh_mean_age,
       avg(HHLDRAGEP) OVER (PARTITION BY SERIALNO) AS hh_mean_hhldragep
FROM current_rows
