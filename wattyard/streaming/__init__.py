"""Streaming services. Each takes a streaming DataFrame and an output directory, and returns the running query.

``every`` is the micro-batch trigger interval. With ``every=None`` a service processes all available data
and then stops, which suits scheduled jobs. When restarted with the same output, it resumes from its checkpoint.
No service drops a message for being late.
"""
