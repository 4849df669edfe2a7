"""Data sources and sinks: input tables, delivered files, landing directories and stored tables."""
