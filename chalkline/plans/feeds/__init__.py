"""Loading and inspecting the landed CSV files."""
