"""Preparation of training text: filters, deduplication, scoring, extraction, formatting and mixing."""
