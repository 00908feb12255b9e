"""Single and bulk lookups for applications."""
