"""Sources and sinks: stored tables, message-log files and Kafka topics."""
