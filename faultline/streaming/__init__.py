"""Structured Streaming jobs: the continuous landing merge and the
latest-revision view of fetched feed responses."""
