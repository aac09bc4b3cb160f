"""creditlens: customer credit-risk scoring on Spark.

The package turns a raw e-commerce transaction export into customer risk
labels, weight-of-evidence features and fitted scoring models, and scores
uploaded transaction files in batches or as a stream.

Layout:

* ``sources``   - table schemas, readers, ingest and quarantine, writers.
* ``functions`` - column expressions (time parsing, recoding, validation).
* ``operators`` - DataFrame -> DataFrame building blocks (ordering, profiling,
  features, RFMS labels, sampling, binning, WoE, models, metrics).
* ``plans``     - end-to-end jobs that read a data folder and return results.
* ``streaming`` - Structured Streaming jobs over uploaded files.
"""

__version__ = "0.1.0"
