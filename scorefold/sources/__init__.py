"""Readers for delivered files, and table storage and export."""
