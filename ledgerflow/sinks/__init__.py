"""Writers for explicitly named files, published results and batch-committed tables."""
