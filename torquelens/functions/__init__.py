"""Column expressions shared by the operators (all JVM-side built-ins)."""

from torquelens.functions.expressions import (
    content_hash,
    div_half_even,
    div_half_up,
    exact_mean,
    failure_mode_of,
    severity_tier,
)

__all__ = ["content_hash", "div_half_even", "div_half_up", "exact_mean", "failure_mode_of", "severity_tier"]
