"""Models that are trained on historical readings, saved, and loaded for scoring."""
