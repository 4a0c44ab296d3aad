"""Planning and operations analytics for a flooring mill, written as Spark jobs."""

__version__ = "0.1.0"
