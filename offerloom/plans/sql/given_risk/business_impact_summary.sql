WITH models AS ($lift_over_popularity), figures AS (
    SELECT best.model_name AS best_model, best.precision_at_3, best.ndcg_at_3,
           h.precision_at_3 / (p.precision_at_3 + 1e-9) AS lift,
           (SELECT count(DISTINCT sme_id) FROM sme_profiles) AS n_smes
    FROM models best
    JOIN models h ON h.model_name = 'hybrid'
    JOIN models p ON p.model_name = 'popularity'
    WHERE best.is_best
)
SELECT *, n_smes * 0.4 * 0.08 * (lift - 1) AS extra_conversions_monthly,
       extra_conversions_monthly * 1014 * 0.025 AS extra_revenue_monthly_usd,
       12 * extra_revenue_monthly_usd AS extra_revenue_annual_usd
FROM figures
