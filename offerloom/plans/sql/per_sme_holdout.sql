SELECT *, (count(*) OVER (PARTITION BY sme_id))::INT AS n_ratings,
       if(n_ratings = 1, 0, greatest(1, n_ratings // 5)) AS n_test,
       if(row_number() OVER (
           PARTITION BY sme_id ORDER BY md5(concat_ws('|', 42, sme_id, product_id))
       ) <= n_test, 'test', 'train') AS split
FROM ($build_ratings)
