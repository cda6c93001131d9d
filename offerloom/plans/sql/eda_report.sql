WITH sizes AS (
    SELECT (SELECT count(*) FROM sme_profiles) AS n_registry_rows,
           (SELECT count(*) FROM sme_financial_profile) AS n_bureau_rows,
           (SELECT count(*) FROM product_interactions) AS n_events,
           (SELECT count(DISTINCT sme_id) FROM sme_profiles) AS n_smes,
           (SELECT count(*) FROM ($product_range)) AS n_products
), rated AS (
    SELECT count(*) AS n_ratings, count(DISTINCT sme_id) AS n_rated_smes,
           avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
    FROM ($build_ratings)
)
SELECT sizes.*, n_ratings, n_rated_smes,
       1 - n_ratings / nullif(n_rated_smes * n_products, 0) AS sparsity,
       n_ratings / nullif(n_rated_smes, 0) AS mean_products, mean_rating, std_rating
FROM sizes, rated
