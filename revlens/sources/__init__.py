"""Sources and sinks: stored tables, delivered text lines and written text outputs."""
