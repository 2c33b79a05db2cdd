"""Geocoding, scoring and change tracking for raw school records."""
