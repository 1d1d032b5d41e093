WITH runs AS (
    SELECT *, [m.value FOR m IN metrics IF m.name = 'F1 score'][1] AS score,
           status = 'Completed' AND isfinite(score) AND score > 0 AS is_good
    FROM training_runs WHERE contains(experiment, 'Inundation')
), best AS (
    SELECT experiment, first(run_id ORDER BY score DESC, run_id) FILTER (is_good) AS best_run_id,
           max(score) FILTER (is_good) AS f1
    FROM runs GROUP BY experiment
)
SELECT best.*,
       CASE WHEN f1 IS NULL THEN 'none' WHEN latest IS NULL THEN 'create'
            WHEN latest_run = best_run_id THEN 'keep' ELSE 'update' END AS action,
       CASE action WHEN 'create' THEN 1 WHEN 'keep' THEN latest WHEN 'update' THEN latest + 1 END
           AS version
FROM best LEFT JOIN (SELECT name, max(version) AS latest, arg_max(run_id, version) AS latest_run
                     FROM model_registry GROUP BY name) ON name = experiment
