"""curvelab: Spark jobs for analysing many training runs of small models.

The package turns the raw outputs of training sweeps (metric logs, run
configurations, checkpointed weights, scored predictions, equation data
files) into clean tables and answers the usual questions about them: how
fast each architecture generalizes, how weights move, which examples are
learned first.  Every job is a chain of DataFrame transformations, so the
same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   -- readers, cleaners and writers of the raw tables.
* ``functions`` -- column expressions (modular arithmetic, permutations,
  vocabulary, name parsing, schedules).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs ``(spark, data_dir, **params)``.
* ``streaming`` -- Structured Streaming jobs over the metric log and
  weight snapshots.
"""

__version__ = "0.1.0"
