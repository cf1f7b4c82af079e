"""The threat classifier: features, split, forest, metrics and persistence."""
