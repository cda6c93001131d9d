-- The training side of the shared split.
SELECT sme_id, product_id, rating FROM ($stratified_split) WHERE split = 'train'
