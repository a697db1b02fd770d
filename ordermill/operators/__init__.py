"""DataFrame-to-DataFrame transforms.

Transforms are independent of sources and sinks. A few materialize an intermediate table in the shared
scratch directory, so calling them triggers Spark jobs.
"""
