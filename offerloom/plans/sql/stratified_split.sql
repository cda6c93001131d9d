SELECT *, if(
    row_number() OVER (PARTITION BY product_id ORDER BY md5(sme_id || '|' || product_id), sme_id)
        <= ceil(count(*) OVER (PARTITION BY product_id) / 5),
    'test', 'train'
) AS split
FROM ($build_ratings)
