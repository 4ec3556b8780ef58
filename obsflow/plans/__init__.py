"""End-to-end jobs: cleaning, features, forecasting and ingestion."""
