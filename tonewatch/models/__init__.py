"""Sentiment and entity models, and model training on stored posts."""
