"""Sources and sinks: captured tables, topics, landing folders, exports and stored tables."""
