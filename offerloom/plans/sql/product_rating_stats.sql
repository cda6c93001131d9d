WITH ratings AS ($build_ratings)
SELECT product_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       stddev_samp(rating) AS std_rating, (SELECT avg(rating) FROM ratings) AS overall_mean
FROM ratings
GROUP BY product_id
