"""cohortlab: cohort analysis of per-sample cell counts on Apache Spark.

Validates raw count sheets, normalises them into stored tables, computes each
population's share of its sample, and compares responder arms with a
distributed Mann-Whitney U test, exact medians and box statistics.
"""

__version__ = "0.1.0"
