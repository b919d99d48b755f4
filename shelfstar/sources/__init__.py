"""Sources and sinks: declared-schema reads of the extracts and the warehouse store."""
