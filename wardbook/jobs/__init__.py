"""Batch jobs that write to a warehouse.

Each job takes an input directory and a warehouse directory, ``out_dir``. If ``out_dir`` is omitted, the job is a
dry run: it runs in full against a temporary warehouse that exists for the lifetime of the application.
"""
