"""Readers and transports: stored tables, topic replays and Kafka."""
