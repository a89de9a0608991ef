"""Sources and sinks: tables, landing files, Kafka topics and replays of stored logs."""
