"""Data sources: archived tables, the message topic and the population folder."""
