"""Job entry points. Each job takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new subdirectory of the shared directory.
Jobs only wire together tables, transformations and sinks. The transformations take and return DataFrames, so
they can be reused with any data source.
"""
