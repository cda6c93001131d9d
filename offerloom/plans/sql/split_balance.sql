SELECT product_id, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test, n_test / count(*) AS test_share
FROM ($stratified_split)
GROUP BY product_id
