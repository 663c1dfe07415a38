"""Build, incrementally load, validate and export the star schema."""
