-- Annual running costs per housing-unit household of release acs1 2023.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
, households AS (
    SELECT * FROM current_rows
    QUALIFY row_number() OVER (PARTITION BY survey, year, SERIALNO ORDER BY SPORDER) = 1
),
costs AS (
    SELECT SERIALNO, STATE, PUMA, INSP AS ins, TAXAMT AS tax,
           CASE WHEN ELEP = 2 THEN 0 ELSE ELEP * 12 END AS elec,
           CASE WHEN WATP = 2 THEN 0 ELSE WATP END AS wat,
           CASE WHEN GASP = 3 THEN 0 ELSE GASP * 12 END AS gas,
           CASE WHEN FULP = 2 THEN 0 ELSE FULP END AS fuel
    FROM households WHERE TYPEHUGQ = '1'
)
SELECT *, coalesce(ins, 0) + coalesce(tax, 0) + coalesce(elec, 0) + coalesce(wat, 0)
          + coalesce(gas, 0) + coalesce(fuel, 0) AS total
FROM costs
