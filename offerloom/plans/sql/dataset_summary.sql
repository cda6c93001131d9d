WITH registry AS ($registry)
SELECT 'sme_profiles' AS table_name, unnest(['rows', 'smes']) AS statistic,
       unnest([count(*), count(DISTINCT sme_id)])::DOUBLE AS value
FROM registry
UNION ALL SELECT 'sme_financial_profile', 'rows', count(*) FROM sme_financial_profile
UNION ALL SELECT 'product_interactions', 'rows', count(*) FROM product_interactions
UNION ALL SELECT 'product_catalog', 'rows', count(*) FROM product_catalog
UNION ALL
SELECT table_name, 'columns', count(*) FROM information_schema.columns
WHERE table_name
    IN ('sme_profiles', 'sme_financial_profile', 'product_interactions', 'product_catalog')
GROUP BY table_name
UNION ALL
SELECT 'sme_profiles', 'missing_' || column_name, sum(n_missing) / sum(n_records)
FROM ($missingness_by_record_quality) GROUP BY column_name
UNION ALL
SELECT 'product_interactions', 'events_' || interaction_type, count(*)
FROM product_interactions GROUP BY interaction_type
UNION ALL
SELECT 'product_interactions', check_name, observed
FROM ($raw_data_checks) WHERE check_name IN ('sparsity', 'max_products')
