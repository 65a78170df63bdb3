"""Structured Streaming jobs that incrementally update results from edit, flood and imagery feeds."""
