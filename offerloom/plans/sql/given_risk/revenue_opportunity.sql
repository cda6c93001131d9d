SELECT product_id, coalesce(product_name, 'Product ' || product_id) AS product_name,
       if(isnan(amount), NULL, amount) AS annual_revenue_usd,
       row_number() OVER (
           ORDER BY round(annual_revenue_usd, 6) DESC NULLS LAST, product_id
       )::INT AS rank,
       sum(annual_revenue_usd) OVER () AS total_revenue_usd
FROM (
    SELECT product_id,
           12 * avg_value_usd * fee_rate * mix_weight * extra_conversions_monthly AS amount
    FROM product_economics, ($business_impact_summary)
)
LEFT JOIN product_catalog USING (product_id)
