"""Structured Streaming jobs. Each takes a stream and a warehouse and returns the started query.

With a trigger interval (``every``), such as "1 minute", a job runs continuously. Without one, it
processes all available data and stops, then resumes from its checkpoint on the next run.
"""
