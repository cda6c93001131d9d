WITH ratings AS ($build_ratings),
grid AS (SELECT * FROM (SELECT DISTINCT sme_id FROM ratings), ($product_range))
SELECT sme_id, list(coalesce(rating, 0) ORDER BY product_id) AS ratings,
       count(rating)::INT AS n_adopted
FROM grid LEFT JOIN ratings USING (sme_id, product_id)
GROUP BY sme_id
