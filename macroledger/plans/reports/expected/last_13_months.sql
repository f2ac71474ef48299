SELECT * FROM {{monthly_summary}} WHERE fecha >= DATE '2023-12-01'
