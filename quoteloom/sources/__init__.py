"""Sources and sinks: input tables, topics, channels and tables that support upserts."""
