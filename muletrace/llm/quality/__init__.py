"""A quality classifier that labels each line good or bad with a linear-chain conditional random field."""

from muletrace.llm.quality.classifier import GOOD_SCORE, QualityModel, fit_quality_model

__all__ = ["GOOD_SCORE", "QualityModel", "fit_quality_model"]
