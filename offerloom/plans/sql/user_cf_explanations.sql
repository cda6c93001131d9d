WITH ratings AS ($build_ratings), facts AS (
    SELECT sme_id, product_id, coalesce(sector, 'your sector') AS sector, n_similar,
           rating_sum / n_similar AS avg_rating, round(10 * rating_sum / n_similar) / 10 AS shown
    FROM ($neighbour_ranking) LEFT JOIN ($profiles) USING (sme_id)
    WHERE rank <= 5
)
SELECT * EXCLUDE shown,
       'SMEs similar to yours in ' || sector || ' adopted this product with avg satisfaction of '
           || shown || '/5 (' || n_similar || ' similar SMEs).' AS explanation
FROM facts
