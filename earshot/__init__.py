"""earshot: listening-data analytics on Spark.

The package turns a raw music play log and a stream of play messages into
cohorts, a track catalog, historical charts, live sliding-window counts,
implicit-feedback recommendations and bulk playlist changes.  Every job is a
plain function over Spark DataFrames, so Catalyst plans it and the work runs
on the executors:

- ``earshot.functions``  column expressions (text keys, hours, ISO times, scores)
- ``earshot.sources``    readers and writers (log lines, TSV, JSON arrays, stores)
- ``earshot.operators``  DataFrame-to-DataFrame operators (cohort, catalog,
  charts, recommender steps, playlists, audits, distributed row numbering)
- ``earshot.streaming``  message encoding, event streams, windowed counts and
  the replay-safe upsert store
- ``earshot.plans``      end-to-end jobs that read the tables from a folder
"""

__version__ = "0.1.0"
