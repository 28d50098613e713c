"""tributary: lineage and data-quality metadata processing on Spark.

Every operator is a DataFrame -> DataFrame function.  ``tributary.plans``
holds the jobs that read a folder of tables and run an operator over them.
"""

__version__ = "0.1.0"
