WITH ratings AS ($build_ratings), traits AS (
    SELECT sme_id, feature, x FROM ($build_sme_features) UNPIVOT (x FOR feature IN (
        annual_revenue_usd, bureau_score, years_in_business, has_bank_account_yn,
        has_mobile_money_yn, has_previous_loan
    ))
), grid AS (SELECT * FROM traits, (SELECT DISTINCT product_id FROM ratings))
SELECT product_id, feature, count(*) AS n_smes, corr(x, (rating IS NOT NULL)::INT) AS correlation
FROM grid LEFT JOIN ratings USING (sme_id, product_id)
GROUP BY product_id, feature
HAVING isfinite(correlation) AND abs(correlation) > 0.05
