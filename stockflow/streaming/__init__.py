"""Tables updated incrementally with Structured Streaming as new files and responses arrive."""
