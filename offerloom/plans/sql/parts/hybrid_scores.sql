-- Reads ratings and default_probability. The hybrid score of every rated SME and product.
WITH grid AS (SELECT * FROM (SELECT DISTINCT sme_id FROM ratings), product_catalog), parts AS (
    SELECT sme_id, product_id, (coalesce(score, 3) - 1) / 4 AS cf_score,
           coalesce(e.content_score, 0) AS content_score,
           coalesce(d.default_probability, 0.15) AS default_probability,
           (1 - coalesce(d.default_probability, 0.15))
               * CASE risk_level WHEN 'low' THEN 1 WHEN 'high' THEN 0.7 ELSE 0.9 END
               AS risk_adjustment
    FROM grid
    LEFT JOIN ($neighbour_ranking) USING (sme_id, product_id)
    LEFT JOIN ($product_eligibility) e USING (sme_id, product_id)
    LEFT JOIN default_probability d USING (sme_id)
)
SELECT *, 0.7 * cf_score + 0.3 * content_score + 0.1 * risk_adjustment AS final_score,
       row_number() OVER (
           PARTITION BY sme_id ORDER BY round(final_score, 9) DESC, product_id
       )::INT AS rank
FROM parts
