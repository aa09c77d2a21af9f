"""ledgerlake: a Spark-native toolkit for daily sales reporting.

It loads and validates sales transactions, keeps tables current by full
replacement or day-by-day reloads, computes grouped summaries and headline
metrics, and produces chart-ready datasets and dashboard documents.  Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune, push down and pipeline the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
