"""General-purpose DataFrame operations that handle key skew."""
