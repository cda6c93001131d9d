WITH split AS ($stratified_split), sides AS (
    SELECT split, count(*) AS n, count(DISTINCT sme_id) AS n_smes,
           count(DISTINCT product_id) AS n_products, sum(rating) AS rating_sum
    FROM split GROUP BY ROLLUP (split)
)
SELECT split || '_ratings' AS artefact, n AS n_rows, n_smes, n_products, rating_sum
FROM sides WHERE split IS NOT NULL
UNION ALL
SELECT coalesce(split, 'user_item') || '_matrix', n_smes, n_smes,
       (SELECT count(*) FROM ($product_range)), rating_sum
FROM sides WHERE split IS DISTINCT FROM 'test'
UNION ALL
SELECT unnest(['sme_features', 'sme_features_scaled']), count(*), count(*), NULL, NULL
FROM ($profiles)
UNION ALL
SELECT 'item_features', count(*), NULL, count(*), NULL FROM product_catalog
