-- Area keys and display names with the first ' PUMA' removed.
SELECT STATEFP20 AS STATE, PUMACE20 AS PUMA, ST_NAME20 AS STATE_NAME,
       regexp_replace(NAMELSAD20, ' PUMA', '') AS PUMA_NAME
FROM area_boundaries
