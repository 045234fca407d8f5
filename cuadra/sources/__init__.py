"""Readers for the input tables and the landed search-API pages."""
