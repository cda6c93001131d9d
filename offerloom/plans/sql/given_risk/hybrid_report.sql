SELECT sme_id, rank, sector, country, annual_revenue_usd, product_id, product_name, final_score,
       cf_score, content_score, risk_adjustment
FROM ($hybrid_recommendations)
JOIN ($profiles) USING (sme_id) JOIN product_catalog USING (product_id)
WHERE rank <= 3
