"""wellscope: production surveillance for oil and gas wells on Apache Spark.

The library turns monthly well production into decline-curve fits, forecasts,
anomaly flags, revenue-leakage estimates, intervention recommendations and
portfolio roll-ups. Every step is a ``DataFrame -> DataFrame`` function, so the
work is partitioned by Spark and grows with the number of wells, not with one
machine.

Sub-packages:

* ``functions`` - column expressions (rounding, text normalisation, parsing).
* ``sources``   - readers and writers for the stored tables and raw uploads.
* ``operators`` - the analysis building blocks (features, fits, scores, ...).
* ``plans``     - ready-made jobs that read a data folder and return a result.
* ``streaming`` - Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"
