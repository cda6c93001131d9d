WITH logged AS (
    SELECT sector, log10(if(annual_revenue_usd < 1, 1, annual_revenue_usd)) AS x
    FROM ($registry) WHERE sector IS NOT NULL
), boxes AS (
    SELECT sector, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
           quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM logged GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 6
)
SELECT sector, count(x) AS n_revenues, q1, q2, q3, min(x) FILTER (x >= low) AS whisker_low,
       max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low OR x > high) AS n_outliers
FROM logged JOIN boxes USING (sector)
GROUP BY ALL
