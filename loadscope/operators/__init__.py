"""DataFrame -> DataFrame building blocks: load, enrichment, statistics, windows."""
