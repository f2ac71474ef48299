SELECT * FROM {{extract_all}}
