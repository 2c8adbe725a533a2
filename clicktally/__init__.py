"""Affiliate-marketing reporting on Apache Spark.

Aggregates impressions, clicks, purchase lines and publisher earnings into a daily table by program,
publisher and promotional tool, and provides a weekly summary plus audits and analyses of both.
"""

__version__ = "0.1.0"
