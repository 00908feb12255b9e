"""Time series analyses. A series is one sensor type's readings at one source, by event time."""
