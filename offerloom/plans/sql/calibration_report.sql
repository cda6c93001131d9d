WITH registry AS ($registry), businesses AS (
    SELECT avg(years_in_business) AS age_mean, stddev_samp(years_in_business) AS age_std,
           avg((years_in_business IS NULL)::INT) AS age_missing,
           avg(owner_age) AS owner_age_mean, stddev_samp(owner_age) AS owner_age_std,
           avg((annual_revenue_usd IS NULL)::INT) AS revenue_missing,
           avg(if(registered_with_tax = 'Yes', 1, 0)) AS tax_share
    FROM registry
), revenues AS (
    SELECT avg(ln(x)) AS revenue_log_mean, stddev_samp(ln(x)) AS revenue_log_std,
           quantile_cont(x, 0.25) AS revenue_p25, quantile_cont(x, 0.5) AS revenue_p50,
           quantile_cont(x, 0.75) AS revenue_p75
    FROM (SELECT annual_revenue_usd AS x FROM registry WHERE x > 100)
), expenses AS (
    SELECT avg(x) AS expense_ratio_mean, stddev_samp(x) AS expense_ratio_std
    FROM (
        SELECT least(2, business_expenses_usd / annual_revenue_usd) AS x
        FROM registry WHERE business_expenses_usd > 0 AND annual_revenue_usd > 0
    )
), habits AS (
    SELECT avg(if(uses_informal_lender IN ('Yes', 'Sometimes'), 1, 0)) AS informal_lender_share,
           avg(if(uses_friends_family_savings IN ('Yes', 'Sometimes'), 1, 0))
               AS family_savings_share
    FROM sme_financial_profile
), cards AS (
    SELECT avg(defaulted_next_month) AS card_default_rate, avg(x) AS limit_log_mean,
           stddev_samp(x) AS limit_log_std
    FROM (
        SELECT *, ln(if(credit_limit > 0 AND NOT isnan(credit_limit), credit_limit / 30, NULL)) AS x
        FROM card_accounts
    )
)
SELECT statistic, value
FROM (SELECT * FROM businesses, revenues, expenses, habits, cards)
UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(*)))
