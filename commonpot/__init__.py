"""Pooled-funding analytics on Apache Spark.

Donors pay into pooled funds and the funds approve projects. Because the money is pooled, a donor
is *associated with* a fund's projects, but the projects are never attributed to it. This package
therefore joins contributions to projects only with a semi join, or after aggregating both sides.
"""

from commonpot.settings import Scope

__all__ = ["Scope"]
__version__ = "0.1.0"
