"""Fetal and infant mortality analytics on Spark."""

from natalens.selection import Selection
from natalens.sources.registry import Registry

__all__ = ["Registry", "Selection"]
