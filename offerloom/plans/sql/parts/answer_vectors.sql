-- Reads answers. Each asker's scaled profile vector, with defaults filled in.
WITH coded AS ($coded_smes), raw AS (
    SELECT asker, [
        coalesce(if(isnan(annual_revenue_usd), NULL, annual_revenue_usd), 1000),
        coalesce(n_employees, 3),
        coalesce(if(isnan(years_in_business), NULL, years_in_business), 2),
        if(isnan(bureau_score), NULL, bureau_score),
        has_bank_account_yn, has_mobile_money_yn, has_previous_loan, has_default,
        n_previous_loans, n_defaults,
        (SELECT min(country_enc) FROM coded
         WHERE coalesce(coded.country, 'unknown') = coalesce(answers.country, 'Kenya')),
        (SELECT min(sector_enc) FROM coded
         WHERE coalesce(coded.sector, 'unknown') = coalesce(answers.sector, 'retail')),
        (SELECT min(urban_rural_enc) FROM coded
         WHERE coalesce(coded.urban_rural, 'unknown') = coalesce(answers.urban_rural, 'urban'))
    ] AS entries
    FROM answers
)
SELECT asker, list((coalesce(entries[place + 1], 0) - low) / width ORDER BY place) AS features
FROM raw, (SELECT DISTINCT place, low, width FROM ($sme_entries))
GROUP BY asker
