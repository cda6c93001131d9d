-- Each offer once, with its week.
SELECT DISTINCT *, date_trunc('week', shown_at)::DATE AS week_start FROM offer_impressions
