"""Models trained on campaign history. Any state that scales with the data is kept in tables."""
