"""Batch jobs that read the input tables, apply the operators, write the outputs and return the result.

Every job takes a SparkSession and the input table directory. Jobs that write output or depend on the window
shape also take `Settings`. If the input directory is optional and set to None, the job reads the panel,
predictions or run log that upstream jobs wrote to the configured data directory.
"""
