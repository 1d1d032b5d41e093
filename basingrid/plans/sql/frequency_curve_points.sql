-- uses: curves
SELECT huc, point::INT AS point, depth, cdf * rate / t / sigma AS density,
       1 / ((1 - atom_prob) * (1 - cdf)) AS return_period
FROM (SELECT *, [if(c = 0, mu - sigma * ln(-ln(p * g_pmp)),
    mu + sigma * (1 - pow(-ln(p * g_pmp), c)) / c)
                 FOR p IN [1e-100, 0.999]] AS ends,
             ends[1] + point * (ends[2] - ends[1]) / 999 AS depth,
                 1 - c * (depth - mu) / sigma AS t,
             if(c = 0, exp(-(depth - mu) / sigma), pow(t, 1 / c)) AS rate, exp(-rate) / g_pmp AS cdf
      FROM curves, range(1000) AS points(point))
