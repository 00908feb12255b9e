"""Topic diagnostics: message inspection, data quality and consumer lag."""
