"""Column expressions: label cleaning and vector arithmetic."""

from kindred.functions.labels import MISSING_TOKEN, fill_missing

__all__ = [
    "MISSING_TOKEN",
    "fill_missing",
]
