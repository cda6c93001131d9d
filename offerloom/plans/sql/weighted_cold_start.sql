WITH neighbours AS (
    SELECT request_id, sme_id, 1 / (1 + sqrt(
        3 * (a[12] <> b[12])::INT + 2 * (a[11] <> b[11])::INT + 1.5 * (a[1] - b[1]) ^ 2
        + (a[6] - b[6]) ^ 2 + (a[5] - b[5]) ^ 2 + 0.5 * (a[3] - b[3]) ^ 2
    )) AS similarity
    FROM ($encode_new_profiles) AS askers (request_id, a), ($sme_vectors) AS pool (sme_id, b)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY round(similarity, 9) DESC, sme_id
    ) <= 15
), scores AS (
    SELECT request_id, product_id, avg(similarity * rating) AS score, count(*) / 15 AS confidence
    FROM neighbours JOIN ($build_ratings) USING (sme_id)
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY round(score, 9) DESC, product_id
       )::INT AS rank,
       product_id, score, confidence
FROM scores
WHERE confidence >= 0.3
QUALIFY rank <= 3
