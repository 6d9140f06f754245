"""Structured Streaming jobs for the resolver log arriving through a message broker."""
