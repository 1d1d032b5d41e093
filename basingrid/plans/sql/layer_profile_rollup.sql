-- uses: cells, layer_names
SELECT scope, huc[:digits] AS code, layer, count(*) AS n_values, count(*) FILTER (v = 0) AS n_zero,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS std_value
FROM (SELECT huc, layer, inputs[place] AS v FROM cells, layer_names),
     (VALUES ('basin', -1), ('region', 2), ('all', 0)) AS scopes(scope, digits)
WHERE v IS NOT NULL GROUP BY ALL
