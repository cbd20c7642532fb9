"""Structured Streaming: topics, fault-tolerant sinks and streaming job management."""
