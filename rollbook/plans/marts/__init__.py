"""Data marts built on the star schema."""
