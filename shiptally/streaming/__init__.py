"""Incremental jobs with Structured Streaming: ingest files as they land, and keep
each period's comparison current as inputs arrive, restartable after a stop."""
