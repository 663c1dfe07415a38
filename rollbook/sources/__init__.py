"""Readers for source files and input tables."""
