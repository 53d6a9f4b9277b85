"""Lazy query plans that derive the four star schema tables from the raw extracts."""
