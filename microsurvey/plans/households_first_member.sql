-- One row per household of every release: member count and the first member's household fields.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT survey, year, SERIALNO,
       count(*) OVER (PARTITION BY survey, year, SERIALNO) AS members,
       STATE, PUMA, TYPEHUGQ, WGTP, TEN, BLD, VALP, INSP, TAXAMT, ELEP, GASP, WATP, FULP, CONP, HHLDRAGEP
FROM current_rows
QUALIFY row_number() OVER (PARTITION BY survey, year, SERIALNO ORDER BY SPORDER) = 1
