"""Ingestion jobs, post-load validation and derived tables for a history store."""
