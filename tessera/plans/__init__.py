"""End-to-end jobs over the stored tables."""
