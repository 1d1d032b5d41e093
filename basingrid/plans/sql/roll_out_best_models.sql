-- uses: promotions, level_models, cells, cell_scores
WITH registry AS (
    SELECT name, version, run_id, intercept, threshold, terms, 'kept' AS status FROM model_registry
    UNION ALL
    SELECT experiment, version, best_run_id, intercept, threshold, terms,
           if(terms IS NULL, 'no_model', 'new')
    FROM promotions LEFT JOIN run_models ON run_id = best_run_id
    WHERE action IN ('create', 'update')
), in_force AS (
    SELECT * EXCLUDE (terms),
           try_cast(regexp_extract(name, '^Inundation_([1-9][0-9]*)_0$', 1) AS INT) AS level,
           [struct_insert(t, places := [list_position(names, f) FOR f IN t.factors]) FOR t IN terms]
               AS terms
    FROM registry, (SELECT list(layer ORDER BY place) AS names FROM layer_names)
    WHERE level IS NOT NULL QUALIFY version = max(version) OVER (PARTITION BY name)
), rescored AS (
    SELECT huc, idx_0, idx_1, local_pos, level, version, run_id, status, threshold,
           if(is_complete, 1 / (1 + exp(-intercept - list_sum([
               t.weight * (list_product(list_select(inputs, t.places)) - t.center) / t.spread
               FOR t IN terms
           ]))), NULL) AS new_chance
    FROM cells, in_force
)
SELECT huc, level, version AS model_version, run_id, status,
       if(status != 'no_model', count(new_chance), NULL) AS n_scored,
       if(status != 'no_model', count(*) FILTER (new_chance > threshold), NULL) AS n_flooded,
       avg(new_chance) AS mean_probability,
       if(status != 'no_model' AND count(cell_scores.model_version) > 0,
          count(*) FILTER ((new_chance > threshold) != says_wet), NULL) AS n_changed
FROM rescored LEFT JOIN cell_scores USING (huc, idx_0, idx_1, local_pos, level)
GROUP BY huc, level, version, run_id, status
