"""Analytics over event and text streams on Spark.

Operators are plain functions over DataFrames (``streamlens.operators``), written
with Spark SQL functions so that the same code serves tables and Structured
Streaming queries. ``streamlens.plans`` holds ready jobs over the input tables.
"""

from streamlens.session import checkpoint_root, run_dir, ship_package_by_value

__all__ = ["checkpoint_root", "run_dir", "ship_package_by_value"]
