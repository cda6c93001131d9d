WITH adopted AS ($build_ratings),
total AS (SELECT count(DISTINCT sme_id) AS n_smes FROM adopted),
picks AS (
    SELECT 'popularity' AS model_name, sme_id, product_id
    FROM ($popularity_recommendations) SEMI JOIN adopted USING (sme_id)
    UNION ALL
    SELECT 'user_cf', sme_id, product_id FROM ($user_cf_recommendations)
    UNION ALL
    SELECT 'item_cf', sme_id, product_id FROM ($item_cf_recommendations)
), shares AS (
    SELECT picks.*,
           -log2(n_adopters / n_smes) / count(*) OVER (PARTITION BY model_name, sme_id) / n_smes
               AS surprise
    FROM picks
    JOIN (SELECT product_id, count(*) AS n_adopters FROM adopted GROUP BY ALL) USING (product_id),
    total
)
SELECT model_name, count(DISTINCT sme_id) AS n_lists, count(DISTINCT product_id) AS n_products,
       n_products / (SELECT count(*) FROM ($product_range)) AS coverage, sum(surprise) AS novelty
FROM shares
GROUP BY model_name
