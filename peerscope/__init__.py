"""peerscope: billing-outlier analytics for provider-by-service extracts on Apache Spark.

The package cleans raw provider-by-service extracts, builds a star-schema warehouse in
Parquet, computes peer benchmarks per specialty and procedure code, scores three risk
rules (charge markup, level-5 visit upcoding, allowed-amount variance), audits warehouse
integrity and writes audit memos.  Every step is a DataFrame-in, DataFrame-out function
so Catalyst plans it and the cluster runs it.
"""

from peerscope.config import RuleConfig, DEFAULT_SCOPE

__all__ = ["RuleConfig", "DEFAULT_SCOPE"]
