-- The donor nearest in home value for every missing running cost of owner one-family households, release acs1 2023.
WITH current_rows AS (
    SELECT * FROM acs_persons WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (PARTITION BY SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
),
owners AS (
    SELECT * FROM current_rows WHERE TEN IN ('1', '2')
    QUALIFY row_number() OVER (PARTITION BY SERIALNO ORDER BY SPORDER) = 1
),
one_family AS (
    SELECT val_min FROM (
        SELECT val_min, val_label FROM var_dictionary WHERE var_code = 'BLD' AND survey = 'acs1' AND year = 2023
        QUALIFY row_number() OVER (PARTITION BY val_min ORDER BY row_id) = 1)
    WHERE val_label IN ('One-family house detached', 'One-family house attached')
),
amounts AS (
    SELECT SERIALNO, STATE, VALP, unnest(['INSP', 'TAXAMT', 'ELEP', 'GASP', 'WATP', 'FULP']) AS variable,
           unnest([INSP, TAXAMT, ELEP, GASP, WATP, FULP]) AS amount
    FROM owners WHERE BLD IN (SELECT val_min FROM one_family)
)
SELECT t.SERIALNO, t.variable, t.STATE, t.VALP, d.SERIALNO AS donor, d.VALP AS donor_VALP, d.amount AS value
FROM amounts t
LEFT JOIN amounts d ON d.STATE = t.STATE AND d.variable = t.variable AND d.amount IS NOT NULL AND d.VALP IS NOT NULL AND t.VALP IS NOT NULL
WHERE t.amount IS NULL
QUALIFY row_number() OVER (PARTITION BY t.SERIALNO, t.variable ORDER BY abs(d.VALP - t.VALP), d.VALP, d.SERIALNO) = 1
