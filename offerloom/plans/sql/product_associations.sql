WITH matrix AS ($item_similarity)
SELECT m.product_id,
       row_number() OVER (
           PARTITION BY m.product_id ORDER BY m.similarity DESC, m.other_product_id
       )::INT AS rank,
       m.other_product_id, m.similarity, m.n_both / greatest(1, own.n_both) AS co_adoption_rate
FROM matrix m
JOIN matrix own ON own.product_id = m.product_id AND own.other_product_id = m.product_id
WHERE m.product_id <> m.other_product_id
QUALIFY rank <= 5
