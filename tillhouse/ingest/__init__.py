"""CSV ingestion into the raw layer: file checks, cleaning, row validation, loading and corrections."""
