-- uses: layer_names
SELECT name, version, intercept, threshold,
       try_cast(regexp_extract(name, '^Inundation_([1-9][0-9]*)_0$', 1) AS INT) AS level,
       [struct_insert(t, places := [list_position(names, f) FOR f IN t.factors]) FOR t IN terms]
           AS terms
FROM model_registry, (SELECT list(layer ORDER BY place) AS names FROM layer_names)
WHERE level IS NOT NULL
