"""Skew-tolerant operators that Spark lacks, designed so that a key's rows need not fit in a single task."""
