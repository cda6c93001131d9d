SELECT request_id, rank, product_id, score, confidence, n_similar
FROM ($newcomer_ranking)
WHERE rank <= 5
