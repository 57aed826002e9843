"""Sources and sinks: landed topics, the commit log and client log lines."""
