SELECT model_name, version_no, run_id, logged AS rmse,
       row_number() OVER (PARTITION BY model_name ORDER BY logged NULLS LAST, version_no DESC) = 1
           AS is_champion,
       current_alias IS NOT DISTINCT FROM 'champion' AS was_champion,
       current_alias IS NOT DISTINCT FROM 'challenger' AS is_challenger
FROM (SELECT *, if(isnan(rmse), NULL, rmse) AS logged FROM model_versions)
