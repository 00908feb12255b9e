"""Structured Streaming jobs. Each builds its sinks from a message stream; ``runner`` runs them."""
