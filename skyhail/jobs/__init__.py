"""End-to-end jobs. Each takes a session and paths, and is a command of ``python -m skyhail``.

A batch job returns its ``Reports``; a streaming job returns the ``StreamingJob`` that it started.
"""
