"""DataFrame-to-DataFrame transformations, independent of stores and storage paths."""
