SELECT 'expenses_over_revenue' AS rule_name, record_no::VARCHAR AS record_id, sme_id,
       business_expenses_usd - annual_revenue_usd AS excess
FROM ($registry) WHERE business_expenses_usd > annual_revenue_usd
UNION ALL
SELECT 'defaults_over_loans', bureau_id, sme_id, n_defaults - n_previous_loans
FROM sme_financial_profile WHERE n_defaults > n_previous_loans
UNION ALL
SELECT 'approved_over_requested', interaction_id, sme_id, amount_approved_usd - amount_requested_usd
FROM product_interactions
WHERE amount_approved_usd > amount_requested_usd AND NOT isnan(amount_approved_usd)
UNION ALL
SELECT 'before_registration', interaction_id, sme_id, registration_date - interaction_date
FROM product_interactions JOIN ($profiles) USING (sme_id) WHERE interaction_date < registration_date
UNION ALL
SELECT 'unknown_sme', interaction_id, sme_id, NULL
FROM product_interactions ANTI JOIN sme_profiles USING (sme_id) WHERE sme_id IS NOT NULL
UNION ALL
SELECT 'unknown_product', interaction_id, sme_id, NULL
FROM product_interactions ANTI JOIN product_catalog USING (product_id) WHERE product_id IS NOT NULL
