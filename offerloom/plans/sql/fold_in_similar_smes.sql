WITH established AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY sme_id)) AS length FROM ($build_ratings)
), newcomers AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY sme_id)) AS length
    FROM ($latest_feedback) ANTI JOIN established USING (sme_id)
    WHERE rating > 0
), pairs AS (
    SELECT n.sme_id, e.sme_id AS neighbour_id,
           sum(n.rating * e.rating) / min(n.length * e.length) AS similarity
    FROM newcomers n JOIN established e USING (product_id)
    GROUP BY ALL
)
SELECT sme_id,
       row_number() OVER (
           PARTITION BY sme_id ORDER BY round(similarity, 9) DESC, neighbour_id
       )::INT AS rank,
       neighbour_id, similarity
FROM pairs
QUALIFY rank <= 5
