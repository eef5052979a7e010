"""DataFrame -> DataFrame building blocks; each works on batch input, and
those marked so in their docstrings also on streaming input."""
