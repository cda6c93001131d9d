SELECT interaction_date, interaction_type, count(*) AS n_events
FROM product_interactions
WHERE interaction_type
    IN ('inquiry', 'application', 'approved', 'rejected', 'completed', 'defaulted')
  AND recorded_at::DATE - interaction_date <= 30
GROUP BY ALL
