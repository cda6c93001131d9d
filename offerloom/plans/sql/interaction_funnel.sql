SELECT stage_no, interaction_type, count(interaction_id) AS n_events
FROM (
    VALUES (1, 'inquiry'), (2, 'application'), (3, 'approved'), (4, 'rejected'), (5, 'completed'),
           (6, 'defaulted')
) AS stages (stage_no, interaction_type)
LEFT JOIN product_interactions USING (interaction_type)
GROUP BY ALL
