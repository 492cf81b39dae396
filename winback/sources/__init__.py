"""Table schemas, data sources and sinks."""
