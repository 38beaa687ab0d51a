"""Incremental streaming jobs with checkpointed, versioned state."""
