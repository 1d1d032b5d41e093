-- uses: curves
SELECT huc, return_period, 1 - 1 / (return_period * (1 - atom_prob)) AS p,
       CASE WHEN p <= 0 THEN NULL WHEN c = 0 THEN mu - sigma * ln(-ln(p * g_pmp))
            ELSE mu + sigma * (1 - pow(-ln(p * g_pmp), c)) / c END AS depth
FROM curves, unnest([2, 5, 10, 25, 50, 100, 200, 500, 1000]) AS periods(return_period)
