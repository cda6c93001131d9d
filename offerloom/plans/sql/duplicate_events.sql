SELECT interaction_id, min(interaction_id) OVER same_event AS original_id, sme_id, product_id,
       count(*) OVER same_event AS n_bookings
FROM product_interactions
WINDOW same_event AS (
    PARTITION BY sme_id, product_id, interaction_type, interaction_date, amount_requested_usd,
        amount_approved_usd, satisfaction_score, repayment_rate_pct, reason_rejection, channel
)
QUALIFY interaction_id > original_id
