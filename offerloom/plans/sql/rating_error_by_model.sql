WITH ratings AS ($train_ratings),
training AS (SELECT 0 AS fold, * FROM ratings),
wanted AS (SELECT 0 AS fold, * FROM ($stratified_split) WHERE split = 'test'),
errors (model_name, miss) AS (
    SELECT 'global_mean', rating - (SELECT avg(rating) FROM ratings) FROM wanted
    UNION ALL
    SELECT 'baseline', rating - prediction FROM ($baseline_predictions)
    UNION ALL
    SELECT 'user_cf', rating - score
    FROM wanted LEFT JOIN ($neighbour_ranking) USING (sme_id, product_id)
    UNION ALL
    SELECT 'item_cf', rating - score
    FROM wanted LEFT JOIN ($item_ranking) USING (sme_id, product_id)
)
SELECT model_name, count(*) AS n_test, count(miss) AS n_predicted, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae
FROM errors
GROUP BY model_name
