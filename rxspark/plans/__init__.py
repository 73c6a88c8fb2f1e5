"""Jobs and reports, organised by subject area.

Each module defines DataFrame transformations, followed by entry points that take a SparkSession
and a data directory. Entry points that write output also take `output_dir`, the warehouse
directory, and return the data they wrote.
"""
