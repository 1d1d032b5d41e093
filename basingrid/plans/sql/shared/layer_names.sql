SELECT unnest(names) AS layer, unnest(range(1, 10)) AS place
FROM (SELECT [
    'twi', 'geofloodindex_local', 'finalelevationstream_local', 'distancestream_local',
    'finalcontribarea_local', 'geofloodindex_nonlocal', 'finalelevationstream_nonlocal',
    'distancestream_nonlocal', 'finalcontribarea_nonlocal'
] AS names)
