"""Per-product market analytics."""
