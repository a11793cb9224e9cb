"""Batch and streaming analytics for price ticks, on PySpark."""

from tickloom.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
