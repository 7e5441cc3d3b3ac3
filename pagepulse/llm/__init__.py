"""Preparation of training text: one module per operation on a document table."""
