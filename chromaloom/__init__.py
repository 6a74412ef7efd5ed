"""Chromatin-profiling analysis on Spark: from raw reads to signal tracks and peaks."""

from chromaloom.session import get_session
from chromaloom.settings import Settings

__all__ = ["Settings", "get_session"]
