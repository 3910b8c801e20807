"""Whole jobs and reports as functions of (spark, data_folder)."""
