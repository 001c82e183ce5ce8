"""Readers for the landing zone: declared schemas, file formats and corrupt input handling."""
