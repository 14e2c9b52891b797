"""NumPy helpers that run inside tasks, on one video or one small batch at a time."""
