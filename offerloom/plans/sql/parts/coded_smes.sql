-- The SME view with its category codes.
SELECT *,
       (dense_rank() OVER (ORDER BY coalesce(country, 'unknown')) - 1)::INT AS country_enc,
       (dense_rank() OVER (ORDER BY coalesce(sector, 'unknown')) - 1)::INT AS sector_enc,
       (dense_rank() OVER (ORDER BY coalesce(urban_rural, 'unknown')) - 1)::INT AS urban_rural_enc
FROM ($build_sme_features)
