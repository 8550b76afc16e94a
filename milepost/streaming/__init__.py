"""Structured Streaming jobs, all of which resume from their checkpoints on restart."""
