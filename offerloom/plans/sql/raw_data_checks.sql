WITH registry AS ($registry),
catalogue AS (SELECT count(*) AS size FROM product_catalog),
held AS (
    SELECT count(DISTINCT product_id) AS n FROM product_interactions
    WHERE sme_id IS NOT NULL GROUP BY sme_id
), checks (check_name, observed, low, high) AS (
    SELECT 'revenue_log_mean', avg(ln(annual_revenue_usd)), 5.5::DOUBLE, 9::DOUBLE
    FROM registry WHERE annual_revenue_usd > 0
    UNION ALL
    SELECT 'default_rate',
           sum(least(greatest(n_defaults, 0), n_previous_loans)) FILTER (n_defaults IS NOT NULL)
               / greatest(1, sum(n_previous_loans)),
           0.12, 0.35
    FROM sme_financial_profile
    UNION ALL
    SELECT 'mobile_money', avg(if(has_mobile_money = 'Have now', 1, 0)), 0.4, 0.85
    FROM sme_financial_profile
    UNION ALL
    SELECT 'sparsity', 1 - (SELECT coalesce(sum(n), 0) FROM held)
               / nullif(size * (SELECT count(DISTINCT sme_id) FROM registry), 0), 0.7, 0.97
    FROM catalogue
    UNION ALL
    SELECT 'max_products', (SELECT max(n) FROM held), NULL, size FROM catalogue
    UNION ALL
    SELECT 'early_events', avg(if(interaction_date < registration_date, 1, 0)), NULL, 0.05
    FROM product_interactions LEFT JOIN ($profiles) USING (sme_id)
    UNION ALL
    SELECT 'business_age', avg(years_in_business), 2, 12 FROM registry
    UNION ALL
    SELECT 'kenya_share', avg((country = 'Kenya')::INT), 0.15, 0.3 FROM registry
)
SELECT *, coalesce(
    (low IS NULL OR observed > low)
        AND (observed < high OR check_name = 'max_products' AND observed = high),
    false
) AS passed
FROM checks
