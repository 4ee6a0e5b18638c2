"""Models trained on stored trips. They are fitted with aggregations and use no randomness."""
