"""Job outputs: persisted tables, reports and intermediate results."""
