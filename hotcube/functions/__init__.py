"""Reusable column expressions: line fields and the normal tail."""
from hotcube.functions.normal import normal_density, upper_tail, upper_tail_py

__all__ = [
    "normal_density",
    "upper_tail",
    "upper_tail_py",
]
