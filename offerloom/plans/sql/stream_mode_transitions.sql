WITH holdings AS (
    SELECT sme_id, min(interaction_date) AS changed_on,
           row_number() OVER (PARTITION BY sme_id ORDER BY changed_on) AS n_products
    FROM ($adoption_events)
    WHERE interaction_date IS NOT NULL
    GROUP BY sme_id, product_id
)
SELECT sme_id, to_mode, from_mode, changed_on
FROM holdings
JOIN (VALUES (2, 'cold_start', 'hybrid'), (5, 'hybrid', 'cf'))
    AS hand_overs (n_products, from_mode, to_mode) USING (n_products)
