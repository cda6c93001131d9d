WITH ratings AS ($build_ratings)
SELECT sme_id, rank, product_id, score, n_similar FROM ($neighbour_ranking) WHERE rank <= 5
