"""Readers and writers. Each handles all samples in one Spark job."""
