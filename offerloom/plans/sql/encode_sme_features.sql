SELECT sme_id, country_enc, sector_enc, urban_rural_enc,
       features[1:4] || features[9:10] || [
           country_enc, sector_enc, urban_rural_enc,
           has_bank_account_yn, has_mobile_money_yn, has_previous_loan, has_default
       ] AS features
FROM ($coded_smes) JOIN ($sme_vectors) USING (sme_id)
