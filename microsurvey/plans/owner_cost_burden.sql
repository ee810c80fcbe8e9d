-- Share of owner households whose running costs exceed 30% of income per area, release acs1 2023.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
),
households AS (
    SELECT * FROM current_rows
    QUALIFY row_number() OVER (PARTITION BY survey, year, SERIALNO ORDER BY SPORDER) = 1
),
owners AS (
    SELECT STATE, PUMA, WGTP, HINCP,
        coalesce(INSP, 0) + coalesce(TAXAMT, 0) + coalesce(CASE WHEN ELEP = 2 THEN 0 ELSE ELEP * 12 END, 0)
        + coalesce(CASE WHEN WATP = 2 THEN 0 ELSE WATP END, 0) + coalesce(CASE WHEN GASP = 3 THEN 0 ELSE GASP * 12 END, 0)
        + coalesce(CASE WHEN FULP = 2 THEN 0 ELSE FULP END, 0) AS total
    FROM households WHERE TYPEHUGQ = '1' AND TEN IN ('1', '2') AND HINCP IS NOT NULL
),
sums AS (
    SELECT STATE, PUMA, CAST(coalesce(sum(WGTP), 0) AS BIGINT) AS owner_hh,
        CAST(coalesce(sum(CASE WHEN total * 10 > HINCP * 3 THEN WGTP END), 0) AS BIGINT) AS burdened_hh
    FROM owners GROUP BY STATE, PUMA
)
SELECT m.STATE, n.ST_NAME20 AS STATE_NAME, m.PUMA, regexp_replace(n.NAMELSAD20, ' PUMA', '') AS PUMA_NAME,
       m.owner_hh, m.burdened_hh, m.burdened_hh / NULLIF(m.owner_hh, 0) AS burden_share
FROM sums m
LEFT JOIN area_boundaries n ON n.STATEFP20 = m.STATE AND n.PUMACE20 = m.PUMA
