-- Reads training (with fold). Steps alternate between products and SMEs; the last two are kept.
WITH RECURSIVE centred AS (
    SELECT fold, sme_id, product_id::VARCHAR AS product,
           rating - avg(rating) OVER (PARTITION BY fold) AS c
    FROM training
), edges AS (
    SELECT fold, 0 AS parity, sme_id AS source, product AS target, c, 10 AS damping FROM centred
    UNION ALL
    SELECT fold, 1, product, sme_id, c, 15 FROM centred
), steps AS (
    SELECT DISTINCT 0 AS step, fold, sme_id AS entity_id, 0::BIGINT AS n_ratings, 0::DOUBLE AS bias
    FROM training
    UNION ALL
    SELECT step + 1, e.fold, target, count(*), sum(c - bias) / (damping + count(*))
    FROM steps s JOIN edges e ON e.fold = s.fold AND source = entity_id AND parity = step % 2
    WHERE step < 20
    GROUP BY step, e.fold, target, damping
)
SELECT fold, if(step = 19, 'product', 'sme') AS kind, entity_id, n_ratings, bias
FROM steps WHERE step >= 19
UNION ALL
SELECT fold, 'global', 'all', count(*), avg(rating) FROM training GROUP BY fold
