WITH fields AS (
    SELECT unnest([
        'none', 'sector', 'country', 'annual_revenue_usd', 'has_mobile_money_yn',
        'has_bank_account_yn', 'years_in_business'
    ]) AS dropped
), answers AS (
    SELECT * REPLACE (
        asker || dropped AS asker,
        if(dropped = 'sector', NULL, sector) AS sector,
        if(dropped = 'country', NULL, country) AS country,
        if(dropped = 'annual_revenue_usd', NULL, annual_revenue_usd) AS annual_revenue_usd,
        if(dropped = 'has_mobile_money_yn', NULL, has_mobile_money_yn) AS has_mobile_money_yn,
        if(dropped = 'has_bank_account_yn', NULL, has_bank_account_yn) AS has_bank_account_yn,
        if(dropped = 'years_in_business', NULL, years_in_business) AS years_in_business
    )
    FROM ($onboarding_answers), fields
), askers AS ($answer_vectors), pool AS ($sme_vectors),
best AS (SELECT asker, max(n_similar) AS support FROM ($look_alike_ranking) GROUP BY ALL)
SELECT dropped AS dropped_field, count(asker) AS n_requests,
       coalesce(sum(support), 0) / 20 / nullif(n_requests, 0) AS mean_confidence,
       count(*) FILTER (support >= 6) AS n_confident
FROM fields LEFT JOIN answers USING (dropped) LEFT JOIN best USING (asker)
GROUP BY dropped
