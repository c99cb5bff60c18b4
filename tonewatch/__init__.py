"""Batch and streaming sentiment analytics over story, headline and comment feeds."""

__version__ = "0.1.0"
