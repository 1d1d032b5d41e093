SELECT experiment, degree, count(*) AS n_runs, avg(train) AS mean_train_auc,
       avg(test) AS mean_test_auc,
       max(train - test) AS max_gap, count(*) FILTER (train - test > 0.03) AS n_overfit,
       first(run_id ORDER BY train - test DESC, run_id) AS worst_run_id
FROM (SELECT experiment, run_id,
             coalesce([p.value FOR p IN params IF p.name = 'poly_expansion_degree'][1], 'unknown')
                 AS degree,
             [m.value FOR m IN metrics IF m.name = 'Train AUC'][1] AS train,
             [m.value FOR m IN metrics IF m.name = 'Test AUC'][1] AS test
      FROM training_runs WHERE status = 'Completed')
WHERE isfinite(train) AND isfinite(test) GROUP BY ALL
