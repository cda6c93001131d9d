WITH arms AS (
    SELECT strategy, count(*) AS n_offers, count(adopted_on) AS n_converted_offers,
           count(DISTINCT sme_id) AS n_smes,
           count(DISTINCT sme_id) FILTER (adopted_on IS NOT NULL) AS n_converted_smes,
           n_converted_smes / n_smes AS adoption_rate
    FROM ($attributed_offers)
    GROUP BY strategy
)
SELECT *, adoption_rate / nullif((SELECT adoption_rate FROM arms WHERE strategy = 'popularity'), 0)
    AS lift
FROM arms
