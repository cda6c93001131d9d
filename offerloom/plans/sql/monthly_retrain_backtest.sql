WITH dated AS (SELECT * FROM ($adoption_events) WHERE interaction_date IS NOT NULL),
arrivals AS (
    SELECT sme_id, product_id, date_trunc('month', min(interaction_date))::DATE AS period
    FROM dated
    GROUP BY sme_id, product_id
    QUALIFY period > min(period) OVER (PARTITION BY sme_id)
), period_ratings AS (
    SELECT period, sme_id, product_id, max(rating) AS rating
    FROM (SELECT DISTINCT period FROM arrivals) JOIN dated ON interaction_date < period
    GROUP BY ALL
), fans AS (
    SELECT period, product_id, count(*) AS n_fans FROM period_ratings WHERE rating >= 3 GROUP BY ALL
), offered AS (
    SELECT 'item_cf' AS model_name, period, sme_id, product_id, rank FROM ($item_ranking_by_period)
    UNION ALL
    SELECT 'popularity', period, sme_id, product_id,
           row_number() OVER (PARTITION BY period, sme_id ORDER BY n_fans DESC, product_id)
    FROM (SELECT DISTINCT period, sme_id FROM arrivals)
    JOIN fans USING (period) ANTI JOIN period_ratings USING (period, sme_id, product_id)
)
SELECT period AS month_start, model_name, count(DISTINCT sme_id) AS n_smes,
       count(*) FILTER (rank <= 3) AS n_hits, n_hits / (3 * n_smes) AS precision_at_3
FROM (SELECT *, unnest(['item_cf', 'popularity']) AS model_name FROM arrivals)
LEFT JOIN offered USING (model_name, period, sme_id, product_id)
GROUP BY period, model_name
