"""Order-event analytics on Spark: from framed event logs to a validated data lake, live metrics and marts."""

__version__ = "0.1.0"
