-- Tenure, building and relationship codes of current persons with their catalogue labels.
WITH current_rows AS (
    SELECT * FROM acs_persons
    WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
, labels AS (
    SELECT survey, year, var_code, val_min, val_label FROM var_dictionary
    WHERE var_code IN ('TEN', 'BLD', 'RELSHIPP')
    QUALIFY row_number() OVER (PARTITION BY survey, year, var_code, val_min ORDER BY row_id) = 1
)
SELECT p.SERIALNO, p.SPORDER, p.TEN, t.val_label AS TEN_label, p.BLD, b.val_label AS BLD_label,
       p.RELSHIPP, r.val_label AS RELSHIPP_label
FROM current_rows p
LEFT JOIN labels t ON t.survey = p.survey AND t.year = p.year AND t.var_code = 'TEN' AND t.val_min = p.TEN
LEFT JOIN labels b ON b.survey = p.survey AND b.year = p.year AND b.var_code = 'BLD' AND b.val_min = p.BLD
LEFT JOIN labels r ON r.survey = p.survey AND r.year = p.year AND r.var_code = 'RELSHIPP' AND r.val_min = p.RELSHIPP
