SELECT delay_code,
       CASE WHEN delay_code BETWEEN 1 AND 6 THEN 30 * delay_code WHEN delay_code IN (7, 8) THEN 180
            ELSE 0 END AS delay_days,
       count(*) AS n_accounts, count(*) / sum(count(*)) OVER () AS share,
       avg(defaulted_next_month) AS default_rate
FROM card_accounts
WHERE delay_code IS NOT NULL
GROUP BY delay_code
