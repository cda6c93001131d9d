SELECT sector, count(*) AS n_smes, count(annual_revenue_usd) AS n_revenues,
       median(annual_revenue_usd) AS median_revenue, avg(annual_revenue_usd) AS mean_revenue,
       stddev_samp(annual_revenue_usd) AS std_revenue,
       row_number() OVER (ORDER BY round(median_revenue, 6) DESC NULLS LAST, sector)::INT AS rank
FROM ($profiles)
WHERE sector IS NOT NULL
GROUP BY sector
