"""Data quality checks for warehouse tables and for exports before they are loaded."""
