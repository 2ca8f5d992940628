"""End-to-end jobs that ingest a delivery and build the warehouse with data quality gates."""
