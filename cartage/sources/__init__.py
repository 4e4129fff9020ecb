"""Data sources and sinks: raw files, deliveries, the truck topic, lake tables and extracts."""
