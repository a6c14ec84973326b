"""Structured Streaming jobs that keep catalog results current as fetch results and listing files land."""
