SELECT sme_id, count(product_id)::INT AS n_products,
       CASE WHEN n_products < 2 THEN 'cold_start' WHEN n_products < 5 THEN 'hybrid' ELSE 'cf' END
           AS serving_mode,
       least(1, 0.3 + 0.15 * n_products)::DOUBLE AS confidence
FROM ($profiles) FULL JOIN ($build_ratings) USING (sme_id)
GROUP BY sme_id
