"""vibrascope: condition monitoring of vibration recordings on Spark.

The package reads raw recordings (MAT files) or long-form sample streams,
cuts them into overlapping windows, computes time- and frequency-domain
features, maintains a load ledger and a feature table, answers the
condition-monitoring queries, and trains anomaly detectors and classifiers,
all as DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions and the vectorised feature kernel.
* ``sources``   - readers for recordings, tables, image folders and JDBC.
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the queries and jobs built from them.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

from vibrascope.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
