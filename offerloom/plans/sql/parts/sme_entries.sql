-- The 13 entries of each SME's profile vector before scaling, with the bounds of each entry.
WITH entries AS (
    SELECT sme_id, unnest(range(13)) AS place, coalesce(unnest([
        annual_revenue_usd, n_employees, years_in_business, bureau_score, has_bank_account_yn,
        has_mobile_money_yn, has_previous_loan, has_default, n_previous_loans, n_defaults,
        country_enc, sector_enc, urban_rural_enc
    ]), 0) AS x
    FROM ($coded_smes)
)
SELECT *, min(x) OVER entry AS low, coalesce(nullif(max(x) OVER entry - low, 0), 1) AS width
FROM entries
WINDOW entry AS (PARTITION BY place)
