"""taskpilot: decide which work tasks to automate, as Spark jobs.

The library cleans raw survey exports about work tasks (task statements,
expert ratings of automation capacity, worker answers about their wish to
automate, worker profiles), rolls the ratings up to one row per task, and
scores every task twice:

* an ROI index -- how worthwhile automating the task is, and
* a friction score -- how much the workers doing it resist automation.

On top of the two scores it recommends an AI-agent role and human skills,
tests how stable the rankings are under other weightings, summarises the
portfolio for dashboards and audits data quality.  Every step is a
``DataFrame -> DataFrame`` transformation, so Catalyst plans each job as a
whole and the work scales with the cluster.

Layout:

``sources``    readers and writers (Parquet tables, CSV exports and sinks)
``functions``  column expressions and distributed statistics helpers
``operators``  the data transformations, grouped by domain
``plans``      whole jobs and the named queries that compose operators
``streaming``  incremental upkeep of rollups and the task master
"""

__version__ = "0.1.0"
