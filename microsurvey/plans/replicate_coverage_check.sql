-- Households and replicate rows that do not pair up, and malformed replicate lists.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
, households AS (SELECT DISTINCT survey, year, SERIALNO FROM current_rows)
SELECT h.survey, h.year, h.SERIALNO, 'no_replicates' AS issue
FROM households h
WHERE NOT EXISTS (SELECT 1 FROM housing_replicates r
                  WHERE r.survey = h.survey AND r.year = h.year AND r.SERIALNO = h.SERIALNO)
UNION ALL
SELECT r.survey, r.year, r.SERIALNO, 'no_persons'
FROM housing_replicates r
WHERE NOT EXISTS (SELECT 1 FROM households h
                  WHERE r.survey = h.survey AND r.year = h.year AND r.SERIALNO = h.SERIALNO)
UNION ALL
SELECT r.survey, r.year, r.SERIALNO, 'bad_length'
FROM housing_replicates r
WHERE r.WGTP_REP IS NULL OR len(r.WGTP_REP) <> 80
   OR len(list_filter(r.WGTP_REP, lambda x: x IS NULL)) > 0
