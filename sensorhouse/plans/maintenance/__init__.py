"""Maintenance jobs that modify loaded tables and export them from the warehouse.

Each job works on a copy in its ``out_dir``. Rows removed from a table are saved before the table is
overwritten, and an interrupted job can be rerun on the same folder.
"""
