-- uses: frequency_points, curve_values
SELECT huc, count(*)::INT AS n_points, if(bool_and(years IS NOT NULL), sum(miss), NULL) AS loss,
       if(loss IS NULL, NULL, first(return_period ORDER BY miss DESC, return_period))
           AS worst_period
FROM (SELECT *, ((return_period - years) / return_period) ^ 2 AS miss
      FROM frequency_points JOIN curve_values USING (huc) WHERE v = depth)
GROUP BY huc
