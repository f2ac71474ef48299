SELECT * EXCLUDE (blob_name, table_name) FROM {{replayed_archives}}
