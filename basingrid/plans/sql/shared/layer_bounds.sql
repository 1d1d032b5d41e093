-- uses: layer_names
SELECT layer, place, low, high, kind
FROM (FROM layer_names UNION ALL VALUES ('heatmap_pluvial', 10), ('heatmap_fluvial', 11))
JOIN (VALUES ('twi', -1, 40), ('geofloodindex', -1, 20), ('finalelevationstream', 0, 250),
             ('distancestream', 0, 10000), ('finalcontribarea', 0, 20000000), ('heatmap', 0, 1)
     ) AS bounds(kind, low, high) ON starts_with(layer, kind)
