"""Batch jobs. Each takes a SparkSession and an input folder, and returns a DataFrame.

``landing`` is the landing zone for raw deliveries, ``store`` is a warehouse or a snapshot, and
``data_dir`` holds both deliveries and a snapshot. Jobs that write take an ``output`` folder,
which defaults to a scratch folder that lasts for the lifetime of the application.
"""
