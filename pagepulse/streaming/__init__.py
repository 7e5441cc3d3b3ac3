"""Structured Streaming jobs sharing their logic with the batch operators."""
