"""Structured Streaming jobs over arriving image files, keypoints and search requests."""
