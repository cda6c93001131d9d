SELECT sme_id, product_id,
       coalesce(min_revenue_usd <= coalesce(annual_revenue_usd, 0), true) AS revenue_ok,
       NOT requires_bank_account OR has_bank_account_yn = 1 AS bank_ok,
       NOT requires_collateral OR coalesce(collateral_type, 'none') <> 'none' AS collateral_ok,
       coalesce(available_countries, 'all') = 'all' OR coalesce(
           list_contains([trim(c, ' ') FOR c IN string_split(available_countries, ',')], country),
           false
       ) AS country_ok,
       (revenue_ok::INT + bank_ok::INT + collateral_ok::INT + country_ok::INT) / 4 AS content_score
FROM ($build_sme_features) LEFT JOIN sme_financial_profile USING (sme_id), product_catalog
