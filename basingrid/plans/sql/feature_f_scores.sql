-- uses: riverine_rows
WITH samples AS (
    SELECT *, avg(v) OVER (PARTITION BY feature, label) AS class_mean,
           avg(v) OVER (PARTITION BY feature) AS mean
    FROM (SELECT label, unnest(inputs) AS v, unnest([
              'twi', 'riverinefloodindex_100_local', 'riverinefloodindex_100_nonlocal',
              'riverinefloodindex_500_local', 'riverinefloodindex_500_nonlocal',
              'finalelevationstream_nonlocal', 'distancestream_nonlocal',
                  'finalcontribarea_nonlocal'
          ]) AS feature FROM riverine_rows WHERE is_usable)
)
SELECT feature, count(*) FILTER (label = 1) AS n_flooded, count(*) FILTER (label = 0) AS n_dry,
       avg(v) FILTER (label = 1) AS mean_flooded, avg(v) FILTER (label = 0) AS mean_dry,
       if(n_flooded > 0 AND n_dry > 0,
          sum((class_mean - mean) ^ 2) / nullif(sum((v - class_mean) ^ 2), 0) * (count(*) - 2),
              NULL) AS f_score
FROM samples GROUP BY feature
