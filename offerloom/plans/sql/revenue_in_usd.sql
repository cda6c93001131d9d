SELECT record_no, sme_id, annual_revenue_reported / rate AS converted_usd,
       coalesce(annual_revenue_usd, converted_usd) AS revenue_usd,
       CASE WHEN revenue_usd IS NULL THEN 'missing' WHEN annual_revenue_usd IS NULL THEN 'converted'
            ELSE 'stated' END AS revenue_source
FROM ($registry)
LEFT JOIN (
    VALUES ('USD', 1), ('KES', 130), ('NGN', 1500), ('TZS', 2500), ('GHS', 12), ('UGX', 3700),
           ('RWF', 1200), ('MAD', 10), ('XOF', 600)
) AS rates (code, rate) ON code = upper(trim(currency_reported, E' \t\r\n'))
