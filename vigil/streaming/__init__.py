"""Structured Streaming jobs: windowed statistics and alerts with checkpointed
state, idempotent versioned sinks, and closing of the last windows."""
