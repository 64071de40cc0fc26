"""Readers and writers for declared inputs, CSV files, scratch space and persisted state."""
