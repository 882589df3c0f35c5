"""ictaflow: Spark jobs that turn long multichannel EEG/ECG recordings into
labelled one-second training chunks for seizure prediction.

Layout:

* ``sources``    scans of the raw archive: file listing, header texts, seizure
                 lists, raw signal pieces and the legacy chunk table.
* ``functions``  column expressions and small per-task helpers (parsing, path
                 keys, channel typing, the decimation filter).
* ``operators``  DataFrame -> DataFrame transforms: catalog, labels, signal,
                 payloads, statistics, selection, timeline, quality, maintenance
                 and the state classifier.
* ``plans``      jobs over a folder of tables that compose operators, write
                 their outputs and return a DataFrame.
* ``streaming``  Structured Streaming versions of the catalog, count and
                 ingest jobs.
"""

__version__ = "0.1.0"
