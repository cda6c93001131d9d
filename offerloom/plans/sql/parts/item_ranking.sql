-- Reads ratings. The whole item-based ranking of every SME.
WITH period_ratings AS (SELECT 0 AS period, * FROM ratings)
SELECT * FROM ($item_ranking_by_period)
