"""Landed objects: listing and discovery, batch readers and staging of files."""
