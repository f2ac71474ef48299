"""Incremental streaming jobs. Each processes the available files and stops; later runs process only new files.

A job stores its checkpoint and tables in its output directory, so calling it with the same directory resumes it.
"""
