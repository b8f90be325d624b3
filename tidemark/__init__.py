"""tidemark: product and customer analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``    -- declared schemas and readers for the raw tables.
* ``functions``  -- column expressions (rounding, mixed-date parsing, text
  clean-up, distribution tails) that stay inside Spark's code generation.
* ``operators``  -- the analyses themselves, each a ``DataFrame -> DataFrame``
  function: funnels, cohorts, RFM, activity, experiments, churn models,
  survival, data cleaning, support quality and statistical tests.
* ``plans``      -- end-to-end jobs that read the raw tables from a folder,
  run the operators and optionally write their outputs.
* ``streaming``  -- Structured Streaming versions of ingestion and daily
  metrics.
"""

__version__ = "0.1.0"
