SELECT sme_id, product_id, max(rating) AS rating FROM ($adoption_events) GROUP BY ALL
