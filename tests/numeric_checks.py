"""Comparison helper for doubles in tests."""

import math


def close(a, b, rel=1e-9, abs_=1e-9):
    """Both None, or equal within the relative and absolute tolerances."""
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
