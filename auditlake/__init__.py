"""auditlake: insider-threat auditing of data-access logs on Apache Spark.

The package turns a raw access log and an identity/HR profile export into
scored, explained and evaluated security incidents. Every step is a
``DataFrame -> DataFrame`` transformation built from Spark's native column
expressions, so Catalyst can prune, push down and pipeline the whole audit.

Layout:

* ``policy``      -- the scoring, suppression and labelling rules as data.
* ``sources``     -- readers for the raw inputs and writers for results.
* ``functions``   -- reusable column expressions (time parsing, scores, text).
* ``operators``   -- table operators: enrichment, baselines, scoring, labels,
                     evaluation, narratives and dashboard aggregates.
* ``plans``       -- end-to-end batch runs that chain the operators.
* ``streaming``   -- the same audit on Structured Streaming.
"""

from auditlake.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
