"""Structured Streaming jobs that keep links up to date as records and files arrive."""
