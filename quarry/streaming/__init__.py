"""Structured Streaming jobs.  Each one keeps a checkpoint, so a stopped job
restarts where it left off without losing or repeating input, and writes its
results so that replaying a micro-batch after a failure rewrites the same
output instead of adding to it."""
