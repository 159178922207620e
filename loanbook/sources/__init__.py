"""Readers for the lending book, reconciliation sides, exports and files."""
