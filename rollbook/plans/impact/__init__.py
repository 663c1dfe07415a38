"""Estimates of a policy's impact on student headcounts."""
