"""Structured Streaming jobs with checkpoints, and the stateful count triggers."""
