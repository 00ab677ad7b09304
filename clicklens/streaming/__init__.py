"""Long-running Structured Streaming jobs, their sinks, and replays of stored topics."""
