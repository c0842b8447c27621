"""Readers for topic records, review files and metric exports."""
