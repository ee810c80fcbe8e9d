-- Weighted quartiles of home value per state for owner one-family households.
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
usable AS (SELECT STATE, VALP, WGTP FROM households WHERE VALP IS NOT NULL AND WGTP > 0),
vals AS (SELECT STATE, VALP, sum(WGTP) AS w FROM usable GROUP BY STATE, VALP),
cum AS (
    SELECT STATE, VALP,
           sum(w) OVER (PARTITION BY STATE ORDER BY VALP) AS upto,
           sum(w) OVER (PARTITION BY STATE) AS total
    FROM vals
),
counts AS (SELECT STATE, count(*) AS households FROM usable GROUP BY STATE)
SELECT c.STATE, n.households,
       min(VALP) FILTER (WHERE upto >= 0.25 * total) AS q25,
       min(VALP) FILTER (WHERE upto >= 0.5 * total) AS q50,
       min(VALP) FILTER (WHERE upto >= 0.75 * total) AS q75
FROM cum c JOIN counts n ON n.STATE = c.STATE
GROUP BY c.STATE, n.households
