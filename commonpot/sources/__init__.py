"""Readers for stored tables, downloaded feed files and country geometries."""
