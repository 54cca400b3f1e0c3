"""dialkit: call-campaign and survey analytics as Spark DataFrame jobs.

The package turns the tables of a dialling and survey system (campaigns,
contacts, respondents, answers, dictionaries and staged imports) into
reports, imports and period-partitioned stores.  Every job is a composition
of Spark SQL operators; Python only assembles plans.

Layout:

* ``sources``   - table catalog with declared schemas, file ingest, JDBC.
* ``functions`` - column expressions (activity flags, question numbers,
  period labels, JSON quoting, interval shifts).
* ``operators`` - reusable DataFrame operators: checked lookups, cohort set
  algebra, positional pivot, partition-independent numbering, top-k,
  template matching, sketches, connected components, atomic publishing.
* ``plans``     - the jobs themselves, grouped by domain.
* ``streaming`` - Structured Streaming versions of the answer-feed jobs.
* ``jobs``      - one ``(spark, tables_dir)`` callable per named job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
