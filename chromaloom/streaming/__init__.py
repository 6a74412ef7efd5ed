"""Streaming jobs that incrementally update results as reads and alignments arrive."""
