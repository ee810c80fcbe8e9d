-- One row per variable of every catalogue release, from its lowest row_id row.
SELECT survey, year, var_code, var_label, data_type, level, val_min, val_max, recode, val_length, val_na
FROM var_dictionary
QUALIFY row_number() OVER (PARTITION BY survey, year, var_code ORDER BY row_id) = 1
