SELECT sme_id, round_even(round(850 * (
           0.40 * least(1, greatest(0, (coalesce(annual_revenue_usd, 0) - 500) / 49500))
           + 0.25 * least(1, greatest(0, coalesce(years_in_business, 0) / 20))
           + 0.20 * has_previous_loan + 0.15 * has_bank_account_yn
       ), 6), 0)::INT AS credit_score
FROM ($build_sme_features)
