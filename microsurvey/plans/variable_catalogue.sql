-- One row per variable of catalogue release acs1 2023, from its lowest row_id row.
SELECT var_code, var_label, data_type, level, val_min, val_max, recode, val_length, val_na
FROM var_dictionary
WHERE survey = 'acs1' AND year = 2023
QUALIFY row_number() OVER (PARTITION BY var_code ORDER BY row_id) = 1
