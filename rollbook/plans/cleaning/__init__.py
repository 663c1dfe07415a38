"""Jobs that transform raw string tables into cleaned and unified tables."""
