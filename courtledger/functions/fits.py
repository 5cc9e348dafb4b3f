"""Least-squares aggregates that return null on zero variance instead of errors or numeric noise."""

from __future__ import annotations


def clamp_correlation(r: str) -> str:
    """Clamp a correlation to [-1, 1], since rounding error can push it out of range."""
    return f"if(abs({r}) > 1, signum({r}), {r})"


def linear_fit_aggregates(x: str, y: str) -> dict[str, str]:
    """Build ``n``, ``slope``, ``intercept`` and ``r`` aggregates for regressing ``y`` on ``x``.

    Neither column may contain nulls.
    """
    x_varies, y_varies = (f"min({column}) < max({column})" for column in (x, y))
    slope = f"try_divide(covar_pop({x}, {y}), var_pop({x}))"
    r = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x})) * sqrt(var_pop({y})))"
    return {
        "n": "count(*)",
        "slope": f"if({x_varies}, {slope}, NULL)",
        "intercept": f"if({x_varies}, avg({y}) - {slope} * avg({x}), NULL)",
        "r": f"if({x_varies} AND {y_varies}, {clamp_correlation(r)}, NULL)",
    }
