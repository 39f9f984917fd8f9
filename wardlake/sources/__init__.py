"""Data sources and sinks: raw datasets, CSV exports and warehouse tables."""
