"""Typed table reads, the table catalogue, and the stores jobs write to."""
