"""Readers for metadata tables and raw records."""
