"""Input readers with declared schemas, ingest, the current-readings store, exports."""
