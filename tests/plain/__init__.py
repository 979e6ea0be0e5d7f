"""Pure-Python reference implementations of the jobs: slow, simple, and independent of the library's logic."""
