-- The housing cost report of release acs1 2023, computed anew for every delivery day.
WITH release AS (
    SELECT *, CAST(delivered_at AS DATE) AS delivered FROM acs_persons WHERE survey = 'acs1' AND year = 2023
),
days AS (SELECT DISTINCT delivered AS day FROM release),
current_rows AS (
    SELECT d.day, r.* FROM days d JOIN release r ON r.delivered <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
),
owners AS (
    SELECT * FROM current_rows WHERE TEN IN ('1', '2')
    QUALIFY row_number() OVER (PARTITION BY day, SERIALNO ORDER BY SPORDER) = 1
),
one_family AS (
    SELECT val_min FROM (
        SELECT val_min, val_label FROM var_dictionary WHERE var_code = 'BLD' AND survey = 'acs1' AND year = 2023
        QUALIFY row_number() OVER (PARTITION BY val_min ORDER BY row_id) = 1)
    WHERE val_label IN ('One-family house detached', 'One-family house attached')
),
households AS (
    SELECT day, STATE, PUMA, WGTP, VALP, INSP, TAXAMT,
           CASE WHEN ELEP = 2 THEN 0 ELSE ELEP * 12 END AS elec, CASE WHEN WATP = 2 THEN 0 ELSE WATP END AS wat,
           CASE WHEN GASP = 3 THEN 0 ELSE GASP * 12 END AS gas, CASE WHEN FULP = 2 THEN 0 ELSE FULP END AS fuel
    FROM owners WHERE BLD IN (SELECT val_min FROM one_family)
),
means AS (
    SELECT day, STATE, PUMA, CAST(coalesce(sum(WGTP), 0) AS BIGINT) AS sf_hh,
        CAST(sum(VALP * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN VALP IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS avg_val,
        CAST(sum(INSP * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN INSP IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS ins,
        CAST(sum(TAXAMT * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN TAXAMT IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS tax,
        CAST(sum(elec * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN elec IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS elec,
        CAST(sum(wat * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN wat IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS wat,
        CAST(sum(gas * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN gas IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS gas,
        CAST(sum(fuel * WGTP) AS BIGINT) / NULLIF(CAST(sum(CASE WHEN fuel IS NOT NULL THEN WGTP END) AS BIGINT), 0) AS fuel
    FROM households GROUP BY day, STATE, PUMA
)
SELECT day, STATE, PUMA, sf_hh, avg_val,
       coalesce(ins, 0) + coalesce(tax, 0) + coalesce(elec, 0) + coalesce(wat, 0) + coalesce(gas, 0) + coalesce(fuel, 0) AS avg_total
FROM means
