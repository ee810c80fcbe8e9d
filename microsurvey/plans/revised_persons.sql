-- Persons re-sent in later deliveries: version count, delivery span, content change.
SELECT survey, year, SERIALNO, SPORDER,
       count(DISTINCT batch_id) AS versions,
       min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at,
       count(DISTINCT (STATE, PUMA, RT, TYPEHUGQ, WGTP, PWGTP, ADJHSG, TEN, BLD, HFL, HHT, HUPAC, VALP, INSP, TAXAMT, ELEP, GASP, WATP, FULP, CONP, SMOCP, OCPIP, GRNTP, GRPIP, HINCP, HHLDRAGEP, AGEP, SCH, SCHG, RELSHIPP, PINCP)) > 1 AS changed
FROM acs_persons
GROUP BY survey, year, SERIALNO, SPORDER
HAVING count(DISTINCT batch_id) >= 2
