SELECT offer_id, sme_id, product_id, strategy, adopted_on,
       (adopted_on - shown_at::DATE)::INT AS days_to_adopt
FROM ($attributed_offers)
WHERE adopted_on IS NOT NULL
