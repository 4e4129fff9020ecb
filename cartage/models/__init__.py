"""Models trained on sales and telemetry, each evaluated on held-out data."""
