-- Violations of the landing guarantees per check.
SELECT 'id_null' AS "check", count(*) FILTER (WHERE id IS NULL) AS n_violations FROM landing_observations
UNION ALL SELECT 'id_repeated', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM landing_observations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'not_national', count(*) FILTER (WHERE state_alpha IS NULL OR state_alpha <> 'US') FROM landing_observations
UNION ALL SELECT 'before_2015', count(*) FILTER (WHERE year IS NULL OR year < 2015) FROM landing_observations
UNION ALL SELECT 'excluded_commodity', count(*) FILTER (WHERE regexp_replace(commodity_desc, '[ ,&()]', '', 'g') IN (SELECT commodity_key FROM commodity_exclusions)) FROM landing_observations
UNION ALL SELECT 'value_nan', count(*) FILTER (WHERE isnan(value)) FROM landing_observations
UNION ALL SELECT 'cv_negative', count(*) FILTER (WHERE cv_percentage < 0) FROM landing_observations
