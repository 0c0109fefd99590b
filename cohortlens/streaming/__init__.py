"""Structured Streaming jobs for incoming deliveries, with checkpoint recovery and exactly-once semantics."""
