"""Compositions of the operators: the layer build and the runnable jobs."""

from spendlens.plans.layers import Layers

__all__ = ["Layers"]
