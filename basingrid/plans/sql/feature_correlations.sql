-- uses: flash_rows, layer_names
SELECT a.layer AS feature_a, b.layer AS feature_b, count(*) AS n_records,
       nullif(corr(inputs[a.place], inputs[b.place]), 'nan'::DOUBLE) AS correlation
FROM flash_rows, layer_names a JOIN layer_names b ON a.place < b.place WHERE is_usable GROUP BY ALL
