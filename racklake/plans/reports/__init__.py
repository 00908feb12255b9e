"""Reports on the curated readings."""
