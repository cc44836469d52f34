"""Composite jobs: the layer builds and the full and incremental loads."""
