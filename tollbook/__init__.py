"""Call rating, billing and margin analytics on Apache Spark.

The package prices telephone calls twice, once at the client's rate card (what
the client pays, per started minute) and once at the carrier's rate card (what
the carrier charges, per billed second under the vendor's rounding rule), and
reports billing, cost and gross margin.

Layout:

* ``sources``   - schemas, readers of the monthly call files and rate cards,
                  and the staging step that merges the months.
* ``functions`` - Column expressions: rating rules, exact money rounding,
                  UTC calendar helpers and customer-name folding.
* ``operators`` - reusable DataFrame building blocks: per-account card terms,
                  size-checked broadcasts, grand totals, sketches, graph
                  components.
* ``plans``     - the reports and analyses, as functions from DataFrames to a
                  DataFrame.
* ``streaming`` - Structured Streaming versions of the rating and running
                  totals.
* ``jobs``      - one function per job taking ``(spark, source_dir)``.
"""

__all__ = ["jobs"]
