-- Products that are in the catalogue or were adopted.
SELECT product_id FROM product_catalog UNION SELECT product_id FROM ($adoption_events)
