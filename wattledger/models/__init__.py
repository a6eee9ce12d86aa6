"""Models fitted to the meter data."""
