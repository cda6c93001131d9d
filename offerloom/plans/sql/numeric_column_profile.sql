WITH cells AS (
    SELECT 'sme_profiles' AS table_name, column_name, cell
    FROM sme_profiles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        owner_age, years_in_business, n_employees, annual_revenue_usd, annual_revenue_reported,
        business_expenses_usd, personal_income_usd
    ))
    UNION ALL
    SELECT 'sme_financial_profile', column_name, cell
    FROM sme_financial_profile UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        n_previous_loans, n_defaults, total_borrowed_usd, current_outstanding_usd,
        worst_payment_delay_days, collateral_value_usd, bureau_score
    ))
    UNION ALL
    SELECT 'product_interactions', column_name, cell
    FROM product_interactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        amount_requested_usd, amount_approved_usd, satisfaction_score, repayment_rate_pct
    ))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       n_missing / n_rows AS missing_rate, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT *, if(isnan(cell), NULL, cell) AS x FROM cells)
GROUP BY table_name, column_name
