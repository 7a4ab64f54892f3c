"""Input schemas, readers and output tables."""
