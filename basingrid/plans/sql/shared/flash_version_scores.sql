-- uses: flash_rows, model_versions
SELECT row_id, huc, pos, is_usable, level, version, threshold_runoff < level AS is_wet,
       if(is_complete, intercept + list_sum([
           t.weight * (list_product(list_select(inputs, t.places)) - t.center)
               / t.spread FOR t IN terms
       ]), NULL) AS margin,
       1 / (1 + exp(-margin)) AS chance, chance > threshold AS says_wet
FROM flash_rows, model_versions
