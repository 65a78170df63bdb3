"""Readers and writers for tables and geospatial file formats."""
