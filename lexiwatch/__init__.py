"""lexiwatch: text classification and model monitoring as Spark jobs.

The package is organised by role:

* ``functions`` -- ``Column -> Column`` building blocks (cleaning, tokens, JSON
  fields, statistical tails).
* ``operators`` -- ``DataFrame -> DataFrame`` operators (TF-IDF, logistic
  regression, drift tests, monitoring windows, log analytics, run history).
* ``sources`` -- readers and writers for corpora, container logs and model tables.
* ``plans`` -- end-to-end jobs that read the service's tables and run the
  operators, one function per job taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the scoring and monitoring jobs.
"""

__version__ = "0.1.0"
