-- Estimated persons and households per release and area.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
, first_members AS (
    SELECT * FROM current_rows
    QUALIFY row_number() OVER (PARTITION BY survey, year, SERIALNO ORDER BY SPORDER) = 1
),
hh AS (
    SELECT survey, year, STATE, PUMA, CAST(coalesce(sum(WGTP), 0) AS BIGINT) AS household_weight
    FROM first_members GROUP BY survey, year, STATE, PUMA
),
people AS (
    SELECT survey, year, STATE, PUMA, count(*) AS persons,
           CAST(coalesce(sum(PWGTP), 0) AS BIGINT) AS person_weight,
           count(DISTINCT SERIALNO) AS households
    FROM current_rows GROUP BY survey, year, STATE, PUMA
)
SELECT p.survey, p.year, p.STATE, p.PUMA, p.persons, p.person_weight, p.households,
       coalesce(h.household_weight, 0) AS household_weight
FROM people p
LEFT JOIN hh h ON h.survey = p.survey AND h.year = p.year AND h.STATE = p.STATE AND h.PUMA = p.PUMA
