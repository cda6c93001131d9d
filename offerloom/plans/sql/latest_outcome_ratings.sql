SELECT sme_id, product_id, interaction_type AS latest_type, interaction_date AS latest_date,
       rating AS latest_rating, max(rating) OVER (PARTITION BY sme_id, product_id) AS best_rating
FROM ($adoption_events)
QUALIFY row_number() OVER (
    PARTITION BY sme_id, product_id ORDER BY interaction_date DESC NULLS LAST, interaction_id DESC
) = 1
