-- uses: flash_rows, layer_names
SELECT list(mean ORDER BY place) AS means
FROM (SELECT place, avg(inputs[place]) AS mean FROM flash_rows, layer_names WHERE is_complete
    GROUP BY place)
