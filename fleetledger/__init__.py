"""Usage, cost and capacity analytics for GPU clusters, as PySpark jobs.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, ``sources``
reads and writes tables, and ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

__version__ = "0.1.0"
