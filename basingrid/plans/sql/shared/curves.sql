SELECT * FROM (
    SELECT huc, gev_mu AS mu, gev_sigma AS sigma, gev_shape AS c, atom_prob,
           1 - c * (pmp - mu) / sigma AS t_pmp,
           CASE WHEN c = 0 THEN exp(-exp(-(pmp - mu) / sigma))
                WHEN t_pmp <= 0 THEN (c > 0)::DOUBLE ELSE exp(-pow(t_pmp, 1 / c)) END AS g_pmp
    FROM basins
    WHERE isfinite(pmp + gev_mu + gev_sigma + gev_shape)
      AND pmp > 0 AND atom_prob >= 0 AND atom_prob < 1 AND gev_sigma > 0
) WHERE g_pmp > 0
