"""Multi-step ETL jobs composed from operators and sources."""
