"""Sources and sinks: raw-layer tables, CSV extracts and the layered table store."""
