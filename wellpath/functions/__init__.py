"""Shared vocabularies and column expressions."""
