"""Readers and writers for the files passed between pipeline stages."""
