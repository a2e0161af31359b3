"""Structured Streaming jobs: ledgered ingest, tails, feed loads, restarts."""
