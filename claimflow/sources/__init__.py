"""Sources and sinks: tables by name, CSV files, landed files and archives."""
