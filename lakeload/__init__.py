"""lakeload: a metadata-driven file-ingestion engine on Spark.

Two small control tables describe every target table of a lake: ``entity``
(file-name pattern, reader options, preprocessing step, SCD type) and
``attribute`` (ordered typed columns, key and tracked flags).  The engine
discovers landed files, routes them by pattern, unpacks zip and Excel
inputs, reads them under the declared schema and merges the rows into the
target as a slowly changing dimension: type 1 overwrites by key, type 2
keeps history.  Every step is a DataFrame-to-DataFrame operator; the
registry of files, the raw archive, the load log and the run report are
ordinary tables.

Subpackages:

* ``functions``  column expressions shared by the operators
* ``sources``    control tables, landing listing, queue messages, CSV, zip
                 and Excel readers, and the versioned Parquet table store
* ``operators``  routing, registry, SCD merges, quality checks, reports
* ``plans``      end-to-end jobs: load a table, run an ingest, drain a backlog
* ``streaming``  Structured Streaming registration and ingestion
"""

from lakeload.session import configure, work_dir

__all__ = ["configure", "work_dir"]
