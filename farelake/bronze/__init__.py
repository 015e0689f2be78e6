"""Data quality audits to run on raw landing rows before ingestion."""
