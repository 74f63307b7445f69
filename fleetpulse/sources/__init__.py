"""Sources and sinks: stored tables, topics and message folders."""
