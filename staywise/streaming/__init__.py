"""Structured Streaming: refresh stored outputs as extract files land."""
