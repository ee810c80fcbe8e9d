-- What adults living with their parents could afford of their area's rental market, release acs1 2023.
WITH current_rows AS (
    SELECT * FROM acs_persons WHERE survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (PARTITION BY SERIALNO, SPORDER ORDER BY delivered_at DESC, batch_id DESC) = 1
),
homes AS (
    SELECT * FROM (SELECT * FROM current_rows QUALIFY row_number() OVER (PARTITION BY SERIALNO ORDER BY SPORDER) = 1)
    WHERE TEN = '3' AND GRNTP IS NOT NULL AND WGTP > 0
),
labels AS (
    SELECT val_min, val_label FROM var_dictionary WHERE var_code = 'RELSHIPP' AND survey = 'acs1' AND year = 2023
    QUALIFY row_number() OVER (PARTITION BY val_min ORDER BY row_id) = 1
),
adults AS (
    SELECT p.SERIALNO, p.SPORDER, p.STATE, p.PUMA, p.PINCP, p.PWGTP,
        CASE WHEN AGEP <= 24 THEN '18_24' WHEN AGEP <= 29 THEN '25_29' WHEN AGEP <= 39 THEN '30s' WHEN AGEP <= 49 THEN '40s'
             WHEN AGEP <= 59 THEN '50s' WHEN AGEP <= 69 THEN '60s' ELSE '70_plus' END AS age_group
    FROM current_rows p JOIN labels l ON l.val_min = p.RELSHIPP
    WHERE p.TYPEHUGQ = '1' AND p.SCH = '1' AND p.AGEP BETWEEN 18 AND 200
      AND l.val_label IN ('Biological son or daughter', 'Adopted son or daughter', 'Stepson or stepdaughter', 'Grandchild',
                          'Son-in-law or daughter-in-law', 'Foster child')
),
each AS (
    SELECT a.SERIALNO, a.SPORDER, a.STATE, a.PUMA, a.age_group, a.PINCP, a.PWGTP, sum(h.WGTP) AS all_homes,
           coalesce(sum(h.WGTP) FILTER (12 * h.GRNTP * 100 <= 30 * a.PINCP), 0) AS paid_for
    FROM adults a LEFT JOIN homes h ON h.STATE = a.STATE AND h.PUMA = a.PUMA
    GROUP BY ALL
)
SELECT STATE, PUMA, age_group, CAST(sum(PWGTP) AS BIGINT) AS adults,
    CAST(sum(PWGTP * paid_for) FILTER (PINCP IS NOT NULL) AS DOUBLE)
        / NULLIF(CAST(sum(PWGTP) FILTER (PINCP IS NOT NULL) AS DOUBLE) * max(all_homes), 0) AS affordable_share,
    CASE WHEN max(all_homes) IS NOT NULL THEN CAST(coalesce(sum(PWGTP) FILTER (PINCP IS NOT NULL AND paid_for = 0), 0) AS DOUBLE)
        / NULLIF(sum(PWGTP) FILTER (PINCP IS NOT NULL), 0) END AS none_affordable
FROM each GROUP BY STATE, PUMA, age_group
