WITH wanted AS (
    SELECT *, (('0x' || md5(sme_id || '|' || product_id)[:8])::BIGINT % 5)::INT AS fold
    FROM ($build_ratings)
), training AS (
    SELECT wanted.* REPLACE (other::INT AS fold)
    FROM wanted JOIN range(5) AS folds (other) ON other <> wanted.fold
), errors AS (
    SELECT fold, count(*) AS n_test, sqrt(avg((prediction - rating) ^ 2)) AS rmse,
           avg(abs(prediction - rating)) AS mae
    FROM ($baseline_predictions)
    GROUP BY fold
)
SELECT *, avg(rmse) OVER () AS rmse_mean, stddev_pop(rmse) OVER () AS rmse_std,
       avg(mae) OVER () AS mae_mean, stddev_pop(mae) OVER () AS mae_std
FROM errors
