"""ETL from raw responses to curated tables: extraction, enrichment, loading and table maintenance."""
