"""Transaction-risk analytics on Spark.

Given a ledger of money movements (sender, receiver, amount, balances, a
confirmed fraud label and an existing detector's flag), the package measures
where fraud concentrates, profiles the accounts involved, scores every
movement against a configurable rule card, ranks cases for review and
measures how much a detector catches.

Layout:

- ``sources``: table schemas and readers, the raw CSV feed parser, label
  decisions and catalog publishing.
- ``functions``: column expressions (exact rounding, rule signals, scores,
  tiers, bands, periods).
- ``operators``: ``DataFrame -> DataFrame`` analyses.
- ``plans``: jobs that read the tables, run analyses and write results.
- ``streaming``: Structured Streaming versions of the loads and analyses.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
