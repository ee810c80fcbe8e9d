-- Declared against received row counts of every delivery.
WITH counts AS (
    SELECT batch_id, count(*) AS received_rows,
           count(DISTINCT (survey, year, SERIALNO, SPORDER)) AS distinct_rows
    FROM acs_persons GROUP BY batch_id
)
SELECT d.batch_id, d.survey, d.year, d.STATE, d.kind, d.declared_rows,
       coalesce(c.received_rows, 0) AS received_rows,
       coalesce(c.distinct_rows, 0) AS distinct_rows,
       CASE WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN d.declared_rows = coalesce(c.received_rows, 0) THEN 'ok'
            WHEN d.declared_rows > coalesce(c.received_rows, 0) THEN 'missing_rows'
            ELSE 'extra_rows' END AS status
FROM deliveries d LEFT JOIN counts c ON c.batch_id = d.batch_id
