-- Reads period_ratings. The whole item-based ranking of every SME in each period.
WITH evidence AS (
    SELECT r.period, sme_id, p.product_id, r.product_id AS held, rating,
           coalesce(similarity, 0) AS weight
    FROM period_ratings r
    JOIN (SELECT DISTINCT period, product_id FROM period_ratings) p ON p.period = r.period
    LEFT JOIN ($item_pairs_by_period) s
        ON s.period = r.period AND s.product_id = p.product_id AND s.other_product_id = r.product_id
    QUALIFY row_number() OVER (
        PARTITION BY r.period, sme_id, p.product_id ORDER BY weight DESC, held
    ) <= 5
), scores AS (
    SELECT period, sme_id, product_id,
           least(5, greatest(1, sum(weight * rating) / sum(abs(weight)))) AS score,
           list(held ORDER BY weight DESC, held) AS closest, max(weight) AS top_similarity
    FROM evidence ANTI JOIN period_ratings USING (period, sme_id, product_id)
    GROUP BY ALL
    HAVING sum(abs(weight)) > 0
)
SELECT *, row_number() OVER (
    PARTITION BY period, sme_id ORDER BY round(score, 9) DESC, product_id
)::INT AS rank
FROM scores
