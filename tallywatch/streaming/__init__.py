"""Streaming jobs. Each checkpoints to its store and resumes from that checkpoint on restart."""
