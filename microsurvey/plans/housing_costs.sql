-- Per-area weighted means of the running costs of owner-occupied one-family
-- homes, release acs1 2023.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
),
owners AS (
    SELECT * FROM current_rows
    WHERE TEN IN ('1', '2')
    QUALIFY row_number() OVER (PARTITION BY survey, year, SERIALNO ORDER BY SPORDER) = 1
),
bld_labels AS (
    SELECT survey, year, val_min, val_label FROM var_dictionary
    WHERE var_code = 'BLD'
    QUALIFY row_number() OVER (PARTITION BY survey, year, var_code, val_min ORDER BY row_id) = 1
),
households AS (
    SELECT o.STATE, o.PUMA, o.WGTP, o.VALP, o.INSP, o.TAXAMT,
           CASE WHEN o.ELEP = 2 THEN 0 ELSE o.ELEP * 12 END AS elec,
           CASE WHEN o.WATP = 2 THEN 0 ELSE o.WATP END AS wat,
           CASE WHEN o.GASP = 3 THEN 0 ELSE o.GASP * 12 END AS gas,
           CASE WHEN o.FULP = 2 THEN 0 ELSE o.FULP END AS fuel
    FROM owners o
    JOIN bld_labels b ON b.survey = o.survey AND b.year = o.year AND b.val_min = o.BLD
    WHERE b.val_label IN ('One-family house detached', 'One-family house attached')
),
means AS (
    SELECT STATE, PUMA,
        CAST(coalesce(sum(WGTP), 0) AS BIGINT) AS sf_hh,
        CAST(sum(VALP * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN VALP IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_val,
        CAST(sum(INSP * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN INSP IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_ins,
        CAST(sum(TAXAMT * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN TAXAMT IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_tax,
        CAST(sum(elec * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN elec IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_elec,
        CAST(sum(wat * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN wat IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_wat,
        CAST(sum(gas * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN gas IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_gas,
        CAST(sum(fuel * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN fuel IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_fuel
    FROM households
    GROUP BY STATE, PUMA
)
SELECT m.STATE, n.ST_NAME20 AS STATE_NAME, m.PUMA,
       regexp_replace(n.NAMELSAD20, ' PUMA', '') AS PUMA_NAME,
       m.sf_hh, m.avg_val, m.avg_ins, m.avg_tax, m.avg_elec, m.avg_wat, m.avg_gas, m.avg_fuel,
       coalesce(m.avg_ins, 0) + coalesce(m.avg_tax, 0) + coalesce(m.avg_elec, 0)
         + coalesce(m.avg_wat, 0) + coalesce(m.avg_gas, 0) + coalesce(m.avg_fuel, 0) AS avg_total
FROM means m
LEFT JOIN area_boundaries n ON n.STATEFP20 = m.STATE AND n.PUMACE20 = m.PUMA
