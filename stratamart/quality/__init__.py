"""Data quality checks for raw data and audits of the changes made during cleaning."""
