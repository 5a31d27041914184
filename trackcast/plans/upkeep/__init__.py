"""Catalogue maintenance: ingesting deliveries, applying changes and exporting data."""
