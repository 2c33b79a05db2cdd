"""KPIs, tables and map data for the dashboard."""
