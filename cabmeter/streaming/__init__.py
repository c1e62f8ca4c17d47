"""Structured Streaming: topic readers, decoders, windowed aggregates and sinks."""
