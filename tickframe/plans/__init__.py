"""End-to-end jobs and named reports.

Every public function whose first two parameters are ``(spark, root)`` reads
the tables under ``root`` (``<root>/<name>.parquet``) and returns a
DataFrame; the jobs among them also publish what they compute.
"""
