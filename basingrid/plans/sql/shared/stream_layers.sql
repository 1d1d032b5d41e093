-- uses: drained, paths
WITH reached AS (
    SELECT source, threshold,
           arg_min({z: z, length: length, accumulation: accumulation, slope: slope}, length) AS s
    FROM paths JOIN drained USING (id) JOIN (VALUES (25), (250)) AS t(threshold)
        ON accumulation >= threshold
    GROUP BY ALL
)
SELECT d.*, l.s AS stream_local, n.s AS stream_nonlocal,
       z - l.s.z AS finalelevationstream_local, l.s.length AS distancestream_local,
       (l.s.accumulation - accumulation)::DOUBLE AS finalcontribarea_local,
       z - n.s.z AS finalelevationstream_nonlocal, n.s.length AS distancestream_nonlocal,
       (n.s.accumulation - accumulation)::DOUBLE AS finalcontribarea_nonlocal
FROM drained d
LEFT JOIN reached l ON l.source = id AND l.threshold = 25
LEFT JOIN reached n ON n.source = id AND n.threshold = 250
