-- Category codes of current rows that the catalogue of their release does not describe.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
),
codes AS (
    SELECT survey, year, 'TYPEHUGQ' AS var_code, TYPEHUGQ AS code, PWGTP FROM current_rows
    UNION ALL
    SELECT survey, year, 'TEN' AS var_code, TEN AS code, PWGTP FROM current_rows
    UNION ALL
    SELECT survey, year, 'BLD' AS var_code, BLD AS code, PWGTP FROM current_rows
    UNION ALL
    SELECT survey, year, 'HFL' AS var_code, HFL AS code, PWGTP FROM current_rows
    UNION ALL
    SELECT survey, year, 'HHT' AS var_code, HHT AS code, PWGTP FROM current_rows
    UNION ALL
    SELECT survey, year, 'HUPAC' AS var_code, HUPAC AS code, PWGTP FROM current_rows
    UNION ALL
    SELECT survey, year, 'SCH' AS var_code, SCH AS code, PWGTP FROM current_rows
    UNION ALL
    SELECT survey, year, 'SCHG' AS var_code, SCHG AS code, PWGTP FROM current_rows
    UNION ALL
    SELECT survey, year, 'RELSHIPP' AS var_code, RELSHIPP AS code, PWGTP FROM current_rows
)
SELECT c.survey, c.year, c.var_code, c.code, count(*) AS rows, CAST(coalesce(sum(c.PWGTP), 0) AS BIGINT) AS weight
FROM codes c
WHERE NOT EXISTS (
    SELECT 1 FROM var_dictionary d
    WHERE d.survey = c.survey AND d.year = c.year AND d.var_code = c.var_code AND d.val_min = c.code)
GROUP BY c.survey, c.year, c.var_code, c.code
