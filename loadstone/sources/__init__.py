"""Data sources and sinks: HTTP, CSV and JSON payloads, files, JDBC and the warehouse directory."""
