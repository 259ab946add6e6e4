"""Composite jobs: the mart build, the weekly refresh and one runnable job per query."""
