"""Flight delay, route network and ride pickup analytics on PySpark."""

__version__ = "0.1.0"
