"""Sources and sinks: typed table scans, CSV extracts, versioned tables."""
