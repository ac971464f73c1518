"""Whole jobs and reports. Each public function taking ``(spark, folder)`` reads the raw tables of
that folder and returns a DataFrame; the jobs that write outputs also take their output paths."""
