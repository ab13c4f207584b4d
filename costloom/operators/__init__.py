"""General-purpose DataFrame operations that stay distributed under key skew."""
