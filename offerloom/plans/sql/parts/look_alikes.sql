-- Reads askers and pool. The 20 other SMEs of the pool with the highest cosine, from all pairs.
WITH pairs AS (
    SELECT asker, sme_id, coalesce(
        list_dot_product(a.features, p.features) / nullif(sqrt(
            list_dot_product(a.features, a.features) * list_dot_product(p.features, p.features)
        ), 0), 0) AS similarity
    FROM askers a JOIN pool p ON asker::VARCHAR <> sme_id
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY asker ORDER BY round(similarity, 9) DESC, sme_id) <= 20
