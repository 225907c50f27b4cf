"""Sources and sinks: raw log lines, stored tables, date-partitioned facts."""
