"""Sources and sinks: table folders, raw JSON lines, lake and store folders."""
