"""Streaming aggregations that stay exact with late, duplicate and updated records."""
