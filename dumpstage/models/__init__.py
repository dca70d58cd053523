"""Models trained on the staged tables. Per-user and per-course state is kept in tables."""
