"""Restartable multi-stage pipelines, each with a single entry point."""
