-- Person rows delivered more than once within one delivery.
SELECT survey, year, SERIALNO, SPORDER, batch_id, count(*) AS copies
FROM acs_persons
GROUP BY SERIALNO, SPORDER, survey, year, STATE, PUMA, RT, TYPEHUGQ, WGTP, PWGTP, ADJHSG, TEN, BLD, HFL, HHT, HUPAC, VALP, INSP, TAXAMT, ELEP, GASP, WATP, FULP, CONP, SMOCP, OCPIP, GRNTP, GRPIP, HINCP, HHLDRAGEP, AGEP, SCH, SCHG, RELSHIPP, PINCP, batch_id, delivered_at
HAVING count(*) > 1
