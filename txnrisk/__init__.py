"""Fraud analytics for card payments on Apache Spark."""

from txnrisk.plans.refresh import refresh
from txnrisk.session import build_session
from txnrisk.settings import FeatureRules, TrainingSettings
from txnrisk.sources.lake import Lake

__all__ = ["FeatureRules", "Lake", "TrainingSettings", "build_session", "refresh"]
