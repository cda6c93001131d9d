-- Reads ratings. All liked products that an SME lacks, most popular first.
WITH grid AS (
    SELECT *
    FROM (SELECT sme_id FROM sme_profiles UNION SELECT sme_id FROM ratings),
         (SELECT product_id, count(*) AS n_fans FROM ratings WHERE rating >= 3 GROUP BY ALL)
)
SELECT sme_id,
       row_number() OVER (PARTITION BY sme_id ORDER BY n_fans DESC, product_id)::INT AS rank,
       product_id, n_fans
FROM grid ANTI JOIN ratings USING (sme_id, product_id)
