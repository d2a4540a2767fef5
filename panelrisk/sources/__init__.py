"""Readers and writers for the statement, label, submission and metadata tables."""
