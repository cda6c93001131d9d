WITH weeks AS (
    SELECT week_start, strategy, count(DISTINCT list_id) AS n_lists, count(adopted_on) AS n_hits,
           n_hits / (3 * n_lists) AS precision_at_3
    FROM ($attributed_offers)
    WHERE slot_no BETWEEN 1 AND 3
    GROUP BY week_start, strategy
)
SELECT w.*, b.precision_at_3 AS baseline_precision,
       2 * w.n_hits * b.n_lists > 3 * b.n_hits * w.n_lists AS on_target
FROM weeks w LEFT JOIN weeks b ON b.week_start = w.week_start AND b.strategy = 'popularity'
