-- uses: curves
-- The normal distribution function is integrated from -12 by Simpson's rule.
WITH masses AS (
    SELECT huc, sum(if(k IN (0, 8000), 1, 2 + k % 2 * 2) * exp(-pow(-12 + k * h, 2) / 2) * h) / 3
        / sqrt(2 * pi()) AS mass
    FROM (SELECT huc, (least((ln(pmp) - ln_mu) / ln_sd, 12) + 12) / 8000 AS h
          FROM basins WHERE isfinite(pmp + ln_mu + ln_sd) AND pmp > 0 AND ln_sd > 0),
              range(8001) AS steps(k)
    GROUP BY huc
)
SELECT huc, 1 / g_pmp AS gev_constant, if(mass >= 1e-9, 1 / mass, NULL) AS lognormal_constant
FROM basins LEFT JOIN curves USING (huc) LEFT JOIN masses USING (huc)
