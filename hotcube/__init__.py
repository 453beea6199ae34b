"""hotcube: space-time hot-spot detection on Spark.

Timestamped, geolocated records become a sparse longitude x latitude x time
cube; every occupied cell is scored with the Getis-Ord Gi* statistic over
its neighbourhood, and the most significant cells are reported. Every step
is a DataFrame-to-DataFrame function, so the whole job is one Catalyst plan.
"""

from hotcube.operators.grid import DEFAULT_SPEC, GridSpec
from hotcube.plans.hotspots import detect_hotspots

__all__ = ["DEFAULT_SPEC", "GridSpec", "detect_hotspots"]
