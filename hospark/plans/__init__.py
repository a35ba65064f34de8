"""Reports and batch jobs, one module per family.

Each report is a function from DataFrames to a DataFrame. Each module also has
``run_*`` functions that read the tables from a source folder and run the
report over the whole tables with its default parameters.
"""
