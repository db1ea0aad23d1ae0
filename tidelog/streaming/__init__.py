"""Structured Streaming forms of the jobs: checkpointed, resumable, exactly-once."""
