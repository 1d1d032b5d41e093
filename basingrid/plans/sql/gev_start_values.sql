-- uses: frequency_points
SELECT huc, count(*)::INT AS n_points, sum(weight * depth) AS weighted_depth,
       0.8 * weighted_depth AS mu_start, 0.1 * weighted_depth AS mu_low, weighted_depth AS mu_high
FROM (SELECT *, 1 / return_period
                - lead(1 / return_period, 1, 0)
                    OVER (PARTITION BY huc ORDER BY return_period) AS weight
      FROM frequency_points)
GROUP BY huc
