"""Punctuality analytics for scheduled transport, implemented as Spark jobs over full tables."""

__version__ = "0.1.0"
