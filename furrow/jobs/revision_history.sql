-- Every revision with the previous value and the change.
SELECT id, CAST(row_number() OVER w AS INTEGER) AS revision, lag(value) OVER w AS prior_value,
       CAST(value AS DOUBLE) - CAST(lag(value) OVER w AS DOUBLE) AS change
FROM landing_observations
WINDOW w AS (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year ORDER BY load_time ASC NULLS FIRST, id ASC NULLS FIRST)
