-- Households whose current members disagree on household fields.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
),
per_household AS (
    SELECT survey, year, SERIALNO, count(*) AS members,
        list_filter([
        CASE WHEN count(DISTINCT BLD) > 1 OR (count(BLD) > 0 AND count(BLD) < count(*)) THEN 'BLD' END,
        CASE WHEN count(DISTINCT CONP) > 1 OR (count(CONP) > 0 AND count(CONP) < count(*)) THEN 'CONP' END,
        CASE WHEN count(DISTINCT ELEP) > 1 OR (count(ELEP) > 0 AND count(ELEP) < count(*)) THEN 'ELEP' END,
        CASE WHEN count(DISTINCT FULP) > 1 OR (count(FULP) > 0 AND count(FULP) < count(*)) THEN 'FULP' END,
        CASE WHEN count(DISTINCT GASP) > 1 OR (count(GASP) > 0 AND count(GASP) < count(*)) THEN 'GASP' END,
        CASE WHEN count(DISTINCT HHLDRAGEP) > 1 OR (count(HHLDRAGEP) > 0 AND count(HHLDRAGEP) < count(*)) THEN 'HHLDRAGEP' END,
        CASE WHEN count(DISTINCT INSP) > 1 OR (count(INSP) > 0 AND count(INSP) < count(*)) THEN 'INSP' END,
        CASE WHEN count(DISTINCT PUMA) > 1 OR (count(PUMA) > 0 AND count(PUMA) < count(*)) THEN 'PUMA' END,
        CASE WHEN count(DISTINCT STATE) > 1 OR (count(STATE) > 0 AND count(STATE) < count(*)) THEN 'STATE' END,
        CASE WHEN count(DISTINCT TAXAMT) > 1 OR (count(TAXAMT) > 0 AND count(TAXAMT) < count(*)) THEN 'TAXAMT' END,
        CASE WHEN count(DISTINCT TEN) > 1 OR (count(TEN) > 0 AND count(TEN) < count(*)) THEN 'TEN' END,
        CASE WHEN count(DISTINCT TYPEHUGQ) > 1 OR (count(TYPEHUGQ) > 0 AND count(TYPEHUGQ) < count(*)) THEN 'TYPEHUGQ' END,
        CASE WHEN count(DISTINCT VALP) > 1 OR (count(VALP) > 0 AND count(VALP) < count(*)) THEN 'VALP' END,
        CASE WHEN count(DISTINCT WATP) > 1 OR (count(WATP) > 0 AND count(WATP) < count(*)) THEN 'WATP' END,
        CASE WHEN count(DISTINCT WGTP) > 1 OR (count(WGTP) > 0 AND count(WGTP) < count(*)) THEN 'WGTP' END
        ], lambda x: x IS NOT NULL) AS differing
    FROM current_rows
    GROUP BY survey, year, SERIALNO
)
SELECT survey, year, SERIALNO, members, list_sort(differing) AS differing
FROM per_household
WHERE len(differing) > 0
