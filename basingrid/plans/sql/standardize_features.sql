-- uses: riverine_rows
WITH scales AS (
    SELECT place, avg(inputs[place]) AS mean, stddev_samp(inputs[place]) AS deviation
    FROM riverine_rows, range(1, 9) AS places(place) WHERE is_usable GROUP BY place
)
SELECT huc, pos, label,
       [if(s.deviation > 0, (inputs[s.place] - s.mean) / s.deviation, 0) FOR s IN scaler]
           AS features
FROM riverine_rows, (SELECT list(scales ORDER BY place) AS scaler FROM scales) WHERE is_usable
