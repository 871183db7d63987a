"""Structured Streaming jobs that keep batch results up to date as rows arrive."""
