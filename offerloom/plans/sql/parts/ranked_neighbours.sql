-- Reads ratings. Each SME's 40 most similar SMEs, from all pairs.
WITH smes AS (
    SELECT sme_id, sector, sqrt(sum(rating * rating)) AS length
    FROM ratings LEFT JOIN ($profiles) USING (sme_id)
    GROUP BY ALL
), dots AS (
    SELECT a.sme_id, b.sme_id AS neighbour_id, sum(a.rating * b.rating) AS dot
    FROM ratings a JOIN ratings b ON a.product_id = b.product_id AND a.sme_id <> b.sme_id
    GROUP BY ALL
), pairs AS (
    SELECT dots.sme_id, neighbour_id,
           least(1, dot / (a.length * b.length) * if(a.sector = b.sector, 1.2, 1)) AS similarity
    FROM dots JOIN smes a ON a.sme_id = dots.sme_id JOIN smes b ON b.sme_id = neighbour_id
)
SELECT sme_id,
       row_number() OVER (
           PARTITION BY sme_id ORDER BY round(similarity, 9) DESC, neighbour_id
       )::INT AS rank,
       neighbour_id, similarity
FROM pairs
QUALIFY rank <= 40
