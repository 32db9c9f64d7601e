"""Sources and sinks: table scans, stored datasets, provider replies, logs and reports."""
