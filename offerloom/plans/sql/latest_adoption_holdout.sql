WITH placed AS (
    SELECT sme_id, product_id, max(rating) AS rating, max(interaction_date) AS last_date,
           count(*) OVER (PARTITION BY sme_id) AS n,
           row_number() OVER (
               PARTITION BY sme_id ORDER BY last_date DESC NULLS LAST, product_id
           ) AS place
    FROM ($adoption_events)
    GROUP BY sme_id, product_id
)
SELECT * EXCLUDE (n, place), if(n > 1 AND place <= greatest(1, n // 5), 'test', 'train') AS split
FROM placed
