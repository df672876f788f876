"""Structured Streaming jobs: the crawl and the trainers' logs processed as they arrive."""
