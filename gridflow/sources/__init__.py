"""Data sources and sinks: files, tables, the metrics service and message brokers."""
