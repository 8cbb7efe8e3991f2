"""tradelens: commerce analytics on Spark.

Sales, campaign, customer, churn, forecast, catalog and review-sentiment
analytics expressed as DataFrame-to-DataFrame operators, plus the jobs that
run them over stored tables (see ``tradelens.jobs``).
"""

__all__ = ["jobs"]
