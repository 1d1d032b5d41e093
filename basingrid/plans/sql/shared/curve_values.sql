-- uses: curves, level_models
-- Each basin's curve at the depths of its storms, of its frequency points and of the runoff levels.
SELECT huc, v, 1 - c * (v - mu) / sigma AS t,
       CASE WHEN c = 0 THEN exp(-(v - mu) / sigma) WHEN t > 0 THEN pow(t, 1 / c) END AS rate,
       coalesce(exp(-rate), (c > 0)::DOUBLE) / g_pmp AS cdf,
       coalesce(cdf * rate / t / sigma, 0) AS density,
       (1 - atom_prob) * (1 - cdf) AS exceedance,
       if(abs(cdf - 1) > 1e-9, 1 / exceedance, NULL) AS years
FROM curves JOIN (
    SELECT huc, runoff AS v FROM storm_runoffs
    UNION SELECT huc, depth FROM depth_frequencies
    UNION SELECT huc, level FROM basins, level_models
) USING (huc)
WHERE isfinite(v) AND v >= 0
