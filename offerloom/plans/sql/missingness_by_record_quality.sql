SELECT coalesce(record_quality, 'unknown') AS record_quality, column_name, count(*) AS n_records,
       count(*) - count(cell) AS n_missing, n_missing / n_records AS missing_rate
FROM ($registry) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    owner_age, years_in_business, annual_revenue_usd, business_expenses_usd, personal_income_usd
))
GROUP BY 1, 2
