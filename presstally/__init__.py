"""Sales and royalty analytics for book publishers, on Apache Spark."""

from presstally.session import build_session
from presstally.settings import Settings

__all__ = ["Settings", "build_session"]
