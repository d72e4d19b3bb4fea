"""Structured Streaming jobs that update tables incrementally.

Records can be duplicated or arrive a day late, and none may be lost. A watermark would drop late records,
and a state store without one grows unbounded. These jobs therefore keep their state in keyed tables, and each
micro-batch reads and rewrites only the data it can affect. The final tables are independent of arrival
order, batch boundaries and restarts.
"""
