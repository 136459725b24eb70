"""tessera: everyday table analytics on Apache Spark.

The package turns a set of small analysis scripts (loyalty analytics for a
restaurant, rankings for a music store, epidemic panel metrics, property-sale
cleaning, cricket exploration, web-page record extraction and a
duplicate-safe comparison of two stock snapshots) into Spark jobs that are
declared with the DataFrame API and left to Catalyst and AQE to plan.

Layout:

* ``sources``   -- table, CSV, snapshot-line and HTML readers, and the sinks.
* ``functions`` -- column-level helpers (text splits, formatting, safe maths).
* ``operators`` -- reusable DataFrame operators (cleaning, ranking, profiling,
  positional alignment, sketches, the snapshot diff).
* ``plans``     -- the analyses themselves, one module per subject area.
* ``streaming`` -- Structured Streaming versions of the running aggregates and
  the restartable snapshot comparison.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
