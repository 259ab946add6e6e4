"""Structured Streaming jobs: the insert-only load over a landing folder and the
weekly report kept current while lake files arrive."""
