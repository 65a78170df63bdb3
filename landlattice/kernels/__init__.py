"""NumPy helpers that several operators call on Arrow batches inside their tasks."""
