"""Batch jobs. Each reads its input paths, writes named tables under ``output``, and is safe to rerun.

Every job returns its main table as read back from storage.
"""
