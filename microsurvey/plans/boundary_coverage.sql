-- Areas of the current microdata matched against the boundary table both ways.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
, persons AS (SELECT STATE, PUMA, count(*) AS persons FROM current_rows GROUP BY STATE, PUMA),
areas AS (SELECT DISTINCT STATEFP20 AS STATE, PUMACE20 AS PUMA FROM area_boundaries)
SELECT coalesce(p.STATE, a.STATE) AS STATE, coalesce(p.PUMA, a.PUMA) AS PUMA,
       coalesce(p.persons, 0) AS persons,
       CASE WHEN p.STATE IS NOT NULL AND a.STATE IS NOT NULL THEN 'matched'
            WHEN p.STATE IS NOT NULL THEN 'no_boundary' ELSE 'no_data' END AS status
FROM persons p FULL OUTER JOIN areas a ON a.STATE = p.STATE AND a.PUMA = p.PUMA
