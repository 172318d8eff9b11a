"""Data sources and storage: feeds, landing zones and warehouse tables."""
