-- Latest revision of each series-year.
SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, arg_max(struct_pack(v := id), (load_time IS NOT NULL, load_time, id)).v AS id,
       arg_max(struct_pack(v := value), (load_time IS NOT NULL, load_time, id)).v AS value,
       arg_max(struct_pack(v := load_time), (load_time IS NOT NULL, load_time, id)).v AS load_time, count(*) AS n_revisions
FROM landing_observations GROUP BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year
