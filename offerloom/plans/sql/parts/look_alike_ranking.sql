-- Reads askers and pool. The whole cold-start ranking of every asker.
SELECT asker, product_id, avg(similarity * rating) AS score, count(*) / 20 AS confidence,
       count(*)::INT AS n_similar,
       row_number() OVER (PARTITION BY asker ORDER BY round(score, 9) DESC, product_id)::INT AS rank
FROM ($look_alikes) JOIN ($build_ratings) USING (sme_id)
GROUP BY asker, product_id
