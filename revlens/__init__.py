"""revlens: business listing and review analytics on Spark DataFrames."""

__version__ = "0.1.0"
