"""Spark batch and streaming jobs that meter users' data usage across mobile antennas."""

__version__ = "0.1.0"
