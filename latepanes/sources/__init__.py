"""Readers for the payment tables and landed JSON-lines files."""
