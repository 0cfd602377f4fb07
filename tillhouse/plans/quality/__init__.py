"""Data quality checks, profiles and audits for the sources and models."""
