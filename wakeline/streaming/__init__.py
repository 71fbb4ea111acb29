"""Structured Streaming jobs: parser, router, gold upserts and live monitors."""
