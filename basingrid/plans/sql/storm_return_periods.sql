-- uses: curve_values
SELECT DISTINCT storm_id,
       CASE WHEN cdf IS NOT NULL THEN 'ok' WHEN isfinite(runoff) AND runoff >= 0 THEN 'no_curve'
            ELSE 'no_runoff' END AS status,
       density, cdf, years AS return_period
FROM storm_runoffs s LEFT JOIN curve_values k ON k.huc = s.huc AND v = runoff
