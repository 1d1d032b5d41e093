-- uses: curve_values
SELECT huc, year(make_timestamp(epoch_us(ended_at)))::INT AS year, count(*) AS n_storms,
       count(*) FILTER (exceedance <= 0.1) AS n_10_year,
       count(*) FILTER (exceedance <= 0.01) AS n_100_year,
       max(runoff) AS max_runoff, first(storm_id ORDER BY runoff DESC, storm_id) AS worst_storm_id
FROM (SELECT DISTINCT * FROM storm_runoffs) JOIN curve_values USING (huc) WHERE v = runoff
GROUP BY ALL
