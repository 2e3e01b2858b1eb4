"""Scratch storage for the intermediate tables of multi-step operators."""

from accrue.runtime import Scratch

__all__ = ["Scratch"]
