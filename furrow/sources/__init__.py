"""Readers of the feed's tables and decoders of saved service responses."""
