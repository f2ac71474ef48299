"""Data quality audits of fetched and stored data: failures, coverage, revisions and outliers."""
