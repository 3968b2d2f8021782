"""trafficscope: web-traffic, sales and threat analytics as Spark DataFrame jobs.

The package turns visit logs and raw HTTP request lines into traffic KPIs, regional and
campaign reports, lead priorities, per-address threat scores, derived session features,
a random-forest traffic classifier and streaming jobs that keep the reports current.

Layout:

* ``functions``  -- Column expressions: rounding, scores, business rules, display text.
* ``sources``    -- declared schemas, readers, cleaning, table and snapshot writers.
* ``operators``  -- DataFrame -> DataFrame operators (filters, KPIs, reports, threats,
  sessions, sampling, the model).
* ``plans``      -- end-to-end jobs that take a data folder and return a report.
* ``streaming``  -- Structured Streaming versions of the reports.
"""

__version__ = "0.1.0"
