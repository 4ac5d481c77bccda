-- Parenthesised codes per commodity name and measure.
SELECT commodity_desc, measure, trim(regexp_extract(text, '\(([^)]*)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS code, count(*) AS n_rows
FROM (SELECT commodity_desc, 'value_text' AS measure, value_text AS text FROM staged_observations
      UNION ALL SELECT commodity_desc, 'cv_percent_text', cv_percent_text FROM staged_observations)
WHERE contains(text, '(')
GROUP BY ALL
