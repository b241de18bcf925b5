"""Sources and sinks: input tables, topics, output tables and shared scratch storage."""
