"""Schema definitions for the feeds and warehouse tables."""
