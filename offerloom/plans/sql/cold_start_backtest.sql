WITH newcomers AS (
    SELECT sme_id, coalesce(sector, 'unknown') AS sector FROM ($profiles)
    QUALIFY year(registration_date) = max(year(registration_date)) OVER ()
), vectors AS ($sme_vectors),
askers AS (SELECT sme_id AS asker, features FROM vectors SEMI JOIN newcomers USING (sme_id)),
pool AS (SELECT * FROM vectors ANTI JOIN newcomers USING (sme_id)),
offered AS (SELECT asker AS sme_id, product_id, rank FROM ($look_alike_ranking) WHERE rank <= 3)
SELECT sector, count(DISTINCT sme_id) AS n_smes, count(rank) AS n_hits,
       n_hits / (3 * n_smes) AS precision_at_3
FROM newcomers JOIN ($build_ratings) USING (sme_id) LEFT JOIN offered USING (sme_id, product_id)
WHERE rating >= 3
GROUP BY sector
