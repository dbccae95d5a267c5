"""Ingestion of source files and delivered feeds into tables."""
