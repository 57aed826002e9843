"""End-to-end jobs built from the operators.

Each module has pure DataFrame functions and, for running on a folder of
tables, ``*_job(spark, tables_dir)`` functions that read the tables, run the
job, write its outputs under the session's checkpoint folder where the job
has outputs, and return the result as a DataFrame.
"""
