-- All registry rows, with NaN read as null.
SELECT * REPLACE (
    if(isnan(owner_age), NULL, owner_age) AS owner_age,
    if(isnan(years_in_business), NULL, years_in_business) AS years_in_business,
    if(isnan(annual_revenue_usd), NULL, annual_revenue_usd) AS annual_revenue_usd,
    if(isnan(annual_revenue_reported), NULL, annual_revenue_reported) AS annual_revenue_reported,
    if(isnan(business_expenses_usd), NULL, business_expenses_usd) AS business_expenses_usd,
    if(isnan(personal_income_usd), NULL, personal_income_usd) AS personal_income_usd
)
FROM sme_profiles
