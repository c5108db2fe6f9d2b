"""Readers for external sources: the provider API, its recorded responses, CSV and JSON."""
