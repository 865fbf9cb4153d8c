"""Structured Streaming jobs: live n-gram counts and request answering."""
