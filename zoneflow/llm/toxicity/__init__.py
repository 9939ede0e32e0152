"""Toxicity scoring using k-nearest neighbours over labelled examples."""

from zoneflow.llm.toxicity.classifier import THRESHOLD, ToxicityModel, fit_toxicity

__all__ = ["THRESHOLD", "ToxicityModel", "fit_toxicity"]
