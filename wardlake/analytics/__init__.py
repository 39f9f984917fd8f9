"""Reports on doctors, departments, patients, billing, stays and treatments.

Each report has a transformation that takes cleaned DataFrames, such as the silver tables, and a
job entry point that takes `(spark, data_dir)` and first cleans the raw datasets in that directory.
"""
