WITH ratings AS ($build_ratings), modes AS ($serving_mode_routing), pool AS ($sme_vectors),
askers AS (SELECT sme_id AS asker, features FROM pool),
rankings AS (
    SELECT sme_id, 'cf' AS serving_mode, product_id, score, rank AS place FROM ($neighbour_ranking)
    UNION ALL
    SELECT sme_id, 'hybrid', product_id, final_score, rank FROM ($hybrid_scores)
    UNION ALL
    SELECT asker, 'cold_start', product_id, score, rank FROM ($look_alike_ranking)
), personal AS (
    SELECT sme_id, row_number() OVER (PARTITION BY sme_id ORDER BY place)::INT AS rank,
           serving_mode AS served_by, product_id, score
    FROM rankings
    SEMI JOIN modes USING (sme_id, serving_mode) ANTI JOIN ratings USING (sme_id, product_id)
)
SELECT * FROM personal WHERE rank <= 3
UNION ALL
SELECT sme_id, rank, 'popularity', product_id, NULL
FROM ($popularity_ranking) ANTI JOIN personal USING (sme_id)
WHERE rank <= 3
