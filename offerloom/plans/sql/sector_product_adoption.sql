WITH members AS (SELECT sme_id, sector FROM ($profiles) WHERE sector IS NOT NULL),
ratings AS (SELECT * FROM ($build_ratings) SEMI JOIN members USING (sme_id)),
grid AS (SELECT * FROM members, (SELECT DISTINCT product_id FROM ratings))
SELECT sector, product_id, count(*) AS n_smes, count(rating) AS n_adopters,
       n_adopters / n_smes AS adoption_rate
FROM grid LEFT JOIN ratings USING (sme_id, product_id)
GROUP BY sector, product_id
