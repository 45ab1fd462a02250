"""Structured Streaming jobs that resume from checkpointed state."""
