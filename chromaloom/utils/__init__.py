"""General-purpose Spark utilities with no genomics-specific logic."""
