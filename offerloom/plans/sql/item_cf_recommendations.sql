WITH ratings AS ($build_ratings)
SELECT sme_id, rank, product_id, score FROM ($item_ranking) WHERE rank <= 5
