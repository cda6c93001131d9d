-- SMEs with a training rating and a liked test product.
SELECT sme_id,
       list(product_id ORDER BY product_id) FILTER (split = 'test' AND rating >= 3) AS relevant
FROM ($stratified_split)
GROUP BY sme_id
HAVING bool_or(split = 'train') AND bool_or(split = 'test' AND rating >= 3)
