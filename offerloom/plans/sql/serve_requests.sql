WITH ratings AS ($build_ratings), ranked AS (
    SELECT request_id, rank, product_id, score, score / 5 AS confidence, n_similar,
           'SMEs similar to yours in ' || coalesce(sector, 'your sector')
               || ' adopted this product with avg satisfaction of '
               || round(10 * rating_sum / n_similar) / 10 || '/5 (' || n_similar
               || ' similar SMEs).' AS explanation
    FROM recommend_requests
    JOIN ($neighbour_ranking) USING (sme_id) LEFT JOIN ($profiles) USING (sme_id)
    UNION ALL
    SELECT request_id, rank, product_id, score, confidence, n_similar,
           n_similar || ' businesses with a profile like yours use this product.'
    FROM ($newcomer_ranking)
), named AS (
    SELECT ranked.*, coalesce(product_name, 'Product ' || product_id) AS product_name,
           coalesce(risk_level, 'medium') AS risk_level
    FROM ranked LEFT JOIN product_catalog USING (product_id)
)
SELECT q.request_id, coalesce(rank, 0) AS rank,
       CASE WHEN sme_id IN (SELECT sme_id FROM ratings) THEN 200 WHEN sme_id IS NOT NULL THEN 404
            WHEN sme_profile IS NOT NULL THEN 200 ELSE 400 END AS status,
       product_id, product_name, risk_level, score, confidence, n_similar, explanation
FROM recommend_requests q
LEFT JOIN named ON named.request_id = q.request_id AND rank <= coalesce(n_wanted, 5)
