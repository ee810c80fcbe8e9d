-- Distinct delivered person rows per release, state and validation outcome.
WITH distinct_rows AS (SELECT DISTINCT * FROM acs_persons),
checked AS (
    SELECT d.*,
        coalesce(d.survey IN ('acs1', 'acs5'), false)
        AND coalesce(regexp_full_match(d.STATE, '[0-9]{2}'), false)
        AND coalesce(regexp_full_match(d.PUMA, '[0-9]{5}'), false)
        AND coalesce(d.SPORDER >= 1, false)
        AND coalesce(d.WGTP >= 0, false)
        AND coalesce(d.PWGTP >= 0, false)
        AND coalesce(d.AGEP BETWEEN 0 AND 99, false)
        AND d.batch_id IN (SELECT batch_id FROM deliveries WHERE batch_id IS NOT NULL) AS good
    FROM distinct_rows d
)
SELECT survey, year, STATE, CASE WHEN good THEN 'accepted' ELSE 'quarantined' END AS outcome, count(*) AS rows
FROM checked
GROUP BY ALL
