"""Sources and sinks: stored tables, landed bronze files, messages, responses."""
