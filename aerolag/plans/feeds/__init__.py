"""Ingestion and table maintenance for the weather and aircraft feeds."""
