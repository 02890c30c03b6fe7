"""Table schemas, the raw video container, the clip store and file sinks."""
