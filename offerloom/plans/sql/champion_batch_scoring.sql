WITH training AS (SELECT 0 AS fold, * FROM ($build_ratings)),
wanted AS (SELECT DISTINCT 0 AS fold, sme_id, product_id FROM rating_feedback)
SELECT sme_id, product_id, prediction AS rating_hat, sme_known, product_known
FROM ($baseline_predictions)
