WITH revenues AS (
    SELECT annual_revenue_usd AS revenue, log10(greatest(revenue, 1)) AS x
    FROM ($registry) WHERE annual_revenue_usd IS NOT NULL
), summary AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low,
           max(x) + if(min(x) = max(x), 0.5, 0) AS high,
           quantile_cont(revenue, [0.25, 0.5, 0.75]) AS q
    FROM revenues HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INT AS bin_no, low + (bin_no - 1) * ((high - low) / 40) AS log_low,
           if(bin_no = 40, high, low + bin_no * ((high - low) / 40)) AS log_high, q
    FROM summary, range(1, 41) AS numbers (bin_no)
)
SELECT bin_no, log_low, log_high,
       (SELECT count(*) FROM revenues WHERE x >= log_low AND (x < log_high OR bin_no = 40))
           AS n_records,
       q[1] AS q1_usd, q[2] AS median_usd, q[3] AS q3_usd
FROM bins
