SELECT * REPLACE (IF(isfinite(valor), valor, NULL) AS valor), '20241231_235959' AS run_stamp FROM observations
