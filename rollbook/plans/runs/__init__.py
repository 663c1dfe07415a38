"""End-to-end pipelines that chain the other plans."""
