"""Join, window and checkpoint utilities for skewed data."""
