-- Reads period_ratings. Adjusted cosine of the products held together in each period.
WITH centred AS (
    SELECT *, rating - avg(rating) OVER (PARTITION BY period, sme_id) AS c FROM period_ratings
), lengths AS (
    SELECT *, sqrt(sum(c * c) OVER (PARTITION BY period, product_id)) AS length FROM centred
)
SELECT period, a.product_id, b.product_id AS other_product_id,
       coalesce(round(sum(a.c * b.c) / nullif(min(a.length * b.length), 0), 9), 0) AS similarity,
       count(*) AS n_both
FROM lengths a JOIN lengths b USING (period, sme_id)
GROUP BY ALL
