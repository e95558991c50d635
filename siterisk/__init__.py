"""siterisk: clinical-trial site-risk scoring and data-quality monitoring on Apache Spark.

Every capability is a DataFrame-to-DataFrame function, so any number of studies,
feeds or monitoring datasets run through one Spark plan.
"""

__version__ = "0.1.0"
