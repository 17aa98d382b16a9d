"""Marts and reports built from cleaned tables."""
