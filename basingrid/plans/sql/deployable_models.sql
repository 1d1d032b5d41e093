SELECT name, version, run_id, len(terms)::INT AS n_terms,
       try_cast(regexp_extract([t.value FOR t IN tags IF t.name = 'runoff'][1],
           '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS runoff,
       try_cast(regexp_extract(name, '^Inundation_([1-9][0-9]*)_0$', 1) AS INT) AS level
FROM model_registry WHERE NOT contains(name, 'Riverine')
QUALIFY version = max(version) OVER (PARTITION BY name)
