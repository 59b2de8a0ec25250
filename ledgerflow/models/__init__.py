"""Models that are trained on a store's history, persisted, and applied to new data."""
