SELECT sme_id, registration_date, country, sector, urban_rural, annual_revenue_usd, n_employees,
       years_in_business, bureau_id, if(isnan(bureau_score), NULL, bureau_score) AS bureau_score,
       n_previous_loans, n_defaults,
       if(regexp_full_match(lower(has_bank_account), '\s*have now\s*'), 1, 0)
           AS has_bank_account_yn,
       if(regexp_full_match(lower(has_mobile_money), '\s*have now\s*'), 1, 0)
           AS has_mobile_money_yn,
       if(n_previous_loans > 0, 1, 0) AS has_previous_loan,
       if(n_defaults > 0, 1, 0) AS has_default
FROM ($profiles) LEFT JOIN sme_financial_profile USING (sme_id)
