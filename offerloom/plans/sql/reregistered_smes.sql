SELECT sme_id, min(sme_id) OVER business AS canonical_sme_id, count(*) OVER business AS n_ids,
       (registration_date - arg_min_null(registration_date, sme_id) OVER business)::INT
           AS days_after
FROM ($profiles)
WHERE business_name <> '' AND phone_number <> ''
WINDOW business AS (PARTITION BY business_name, phone_number, country, region, sector)
QUALIFY n_ids > 1
