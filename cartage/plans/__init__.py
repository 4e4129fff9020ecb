"""Batch jobs that load the bronze, silver and gold layers and keep them up to date."""
