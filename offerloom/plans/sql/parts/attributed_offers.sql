-- Each offer with the first adoption in the 30 days after it.
SELECT *, (
    SELECT min(interaction_date) FROM ($adoption_events) e
    WHERE e.sme_id = o.sme_id AND e.product_id = o.product_id
      AND interaction_date - shown_at::DATE BETWEEN 0 AND 30
) AS adopted_on
FROM ($offers) o
