"""Structured Streaming jobs.

Each ``start_*`` function returns the running query. With a trigger interval (``every``), the query
runs until stopped; without one, it processes the available data and terminates. When restarted on
the same warehouse, it resumes from its checkpoint. To run the same job on multiple sources, give
each query a unique ``name``.
"""
