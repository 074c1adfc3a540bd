"""Trace and session analytics on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and stores, ``streaming`` streaming jobs, and ``plans`` end-to-end jobs that read a
directory of input tables.
"""

__version__ = "0.1.0"
