SELECT * FROM {{current_values}}
