"""Structured Streaming jobs. Each resumes from its state folder without data loss or duplicates."""
