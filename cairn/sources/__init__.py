"""Readers with explicit schemas, validating loaders and sinks."""
