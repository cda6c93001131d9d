WITH weeks AS (
    SELECT week_start, count(*) AS n_offers, sqrt(avg((shown_score - rating) ^ 2)) AS rmse,
           avg(abs(shown_score - rating)) AS mae
    FROM ($offers) JOIN ($build_ratings) USING (sme_id, product_id)
    WHERE NOT isnan(shown_score)
    GROUP BY week_start
)
SELECT *, arg_min(rmse, week_start) OVER () AS baseline_rmse,
       abs(rmse - baseline_rmse) > 0.1 AS needs_refit
FROM weeks
