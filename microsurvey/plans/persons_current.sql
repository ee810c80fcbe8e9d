-- Current person table: latest delivery per person, all columns.
WITH current_rows AS (
    SELECT * FROM acs_persons
    QUALIFY row_number() OVER (
        PARTITION BY survey, year, SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT * FROM current_rows
