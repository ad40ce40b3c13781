"""End-to-end jobs over an archive (see ``tickmood.sources.archive``), each called as ``job(spark, archive_dir)``.

The archive is read-only. A job that needs tables, topics or checkpoints creates them in a new workspace in the shared
folder and returns what it wrote there. Streaming jobs receive the archived rows in parts and are restarted in between.

Each ``*_sql`` module holds DuckDB reference queries for the matching job module, which the tests compare results with.
"""
