WITH ratings AS ($build_ratings)
SELECT sme_id, product_id, 0.7 * cf_score + 0.3 * content_score AS raw_score,
       row_number() OVER (
           PARTITION BY sme_id ORDER BY round(raw_score, 9) DESC, product_id
       )::INT AS raw_rank,
       final_score AS adjusted_score, rank AS adjusted_rank
FROM ($hybrid_scores)
