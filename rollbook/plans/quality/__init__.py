"""Quality checks and column profiles."""
