"""Read-only data quality audits for the change log, staging table and dimension."""
