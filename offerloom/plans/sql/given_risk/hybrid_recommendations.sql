WITH ratings AS ($build_ratings)
SELECT sme_id, rank, * EXCLUDE (sme_id, rank) FROM ($hybrid_scores) WHERE rank <= 5
