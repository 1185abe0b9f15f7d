"""Structured Streaming jobs. Each checkpoints to durable storage and resumes from its checkpoint on restart."""
