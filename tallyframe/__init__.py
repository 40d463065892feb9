"""tallyframe: Spark DataFrame operators and jobs for questionnaire analytics.

Clean and type a wide answer export, reshape multi-select and matrix questions
to long form, build cross-tabulations with exact respondent counts, shares and
ranks, and validate the results with data-quality checks, reconciliations and
audits.  Everything is a lazy ``DataFrame -> DataFrame`` plan that Spark
optimises and runs on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
