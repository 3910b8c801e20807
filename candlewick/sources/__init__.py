"""Sources and sinks: vendor export lines in, bar tables and logs out."""
