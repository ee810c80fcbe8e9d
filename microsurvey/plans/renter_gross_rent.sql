-- Mean gross rent and rent share of income of renter households per area, release acs1 2023.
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
means AS (
    SELECT STATE, PUMA, CAST(coalesce(sum(WGTP), 0) AS BIGINT) AS renter_hh,
        CAST(sum(GRNTP * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN GRNTP IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_rent,
        CAST(sum(GRPIP * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN GRPIP IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_rent_pct
    FROM households WHERE TEN = '3' GROUP BY STATE, PUMA
)
SELECT m.STATE, n.ST_NAME20 AS STATE_NAME, m.PUMA, regexp_replace(n.NAMELSAD20, ' PUMA', '') AS PUMA_NAME,
       m.renter_hh, m.avg_rent, m.avg_rent_pct
FROM means m
LEFT JOIN area_boundaries n ON n.STATEFP20 = m.STATE AND n.PUMACE20 = m.PUMA
