"""Generic distributed operators with no school-specific logic."""
