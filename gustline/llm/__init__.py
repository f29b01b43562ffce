"""Text corpus preparation for language model training. Nothing else in gustline depends on it."""
