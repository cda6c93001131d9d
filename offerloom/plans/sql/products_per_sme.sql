WITH held AS (SELECT count(*)::INT AS n_products FROM ($build_ratings) GROUP BY sme_id)
SELECT n_products, count(*) AS n_smes, count(*) / (SELECT count(*) FROM held) AS share,
       (SELECT avg(n_products) FROM held) AS mean_products
FROM held
GROUP BY n_products
