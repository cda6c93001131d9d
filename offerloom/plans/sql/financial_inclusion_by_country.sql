SELECT country, row_number() OVER (ORDER BY count(*) DESC, country)::INT AS rank,
       count(*) AS n_records, avg(if(lower(has_bank_account) = 'have now', 100, 0)) AS bank_pct,
       avg(if(lower(has_mobile_money) = 'have now', 100, 0)) AS mobile_money_pct
FROM sme_financial_profile JOIN ($profiles) USING (sme_id)
WHERE country IS NOT NULL
GROUP BY country
QUALIFY rank <= 8
