SELECT * EXCLUDE (obs), IF(status IN ('ok', 'no_data'), json_array_length(obs)::BIGINT, NULL) AS n_obs
FROM {{classified_responses}}
