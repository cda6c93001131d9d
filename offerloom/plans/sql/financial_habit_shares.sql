WITH answers AS (
    SELECT attribute, value
    FROM sme_profiles
    UNPIVOT (value FOR attribute IN (keeps_financial_records, registered_with_tax))
    UNION ALL
    SELECT attribute, value FROM sme_financial_profile UNPIVOT (value FOR attribute IN (
        uses_informal_lender, uses_friends_family_savings, has_loan_account, has_credit_card,
        has_debit_card, has_internet_banking
    ))
)
SELECT attribute, value, count(*) AS n_records,
       count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value)::INT AS rank
FROM answers
GROUP BY attribute, value
