"""DataFrame transformations that are independent of file paths and study-specific constants."""
