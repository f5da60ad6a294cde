"""Load, explore and predict user-movie ratings with PySpark.

A ratings table has the columns ``user_id``, ``item_id``, ``rating`` and ``ts`` (Unix epoch
seconds). A catalogue has ``item_id``, ``title`` and ``genres``, with one row per movie.
"""

__version__ = "0.1.0"
