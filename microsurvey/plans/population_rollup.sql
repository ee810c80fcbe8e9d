-- Person weight totals per area, state and release, with the level named.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT 'PUMA' AS level, survey, year, STATE, PUMA, count(*) AS persons,
       CAST(coalesce(sum(PWGTP), 0) AS BIGINT) AS person_weight
FROM current_rows GROUP BY survey, year, STATE, PUMA
UNION ALL
SELECT 'State', survey, year, STATE, NULL, count(*), CAST(coalesce(sum(PWGTP), 0) AS BIGINT)
FROM current_rows GROUP BY survey, year, STATE
UNION ALL
SELECT 'National', survey, year, NULL, NULL, count(*), CAST(coalesce(sum(PWGTP), 0) AS BIGINT)
FROM current_rows GROUP BY survey, year
