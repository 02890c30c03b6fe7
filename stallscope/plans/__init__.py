"""End-to-end jobs over the catalogue tables.

Each public job takes ``(spark, root)`` where ``root`` is the folder holding the
tables, and returns a DataFrame.  Jobs with side effects (stores, snapshots, label
files) write under the session's shared job folder.
"""
