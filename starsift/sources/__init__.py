"""Readers and writers for review files, tables, reports, manifests and saved models."""
