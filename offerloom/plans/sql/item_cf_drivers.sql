WITH ratings AS ($build_ratings)
SELECT sme_id, product_id, closest[1:2] AS drivers, top_similarity,
       'Because you adopted products ' || drivers::VARCHAR || ', we recommend product '
           || product_id || '.' AS explanation
FROM ($item_ranking)
WHERE rank <= 5
