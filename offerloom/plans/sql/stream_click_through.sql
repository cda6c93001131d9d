SELECT week_start, strategy, count(*) AS n_offers, count(*) FILTER (clicked) AS n_clicks,
       n_clicks / n_offers AS click_rate
FROM ($offers)
GROUP BY week_start, strategy
