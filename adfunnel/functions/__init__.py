"""Column expressions: JVM-side building blocks used by the operators."""

from adfunnel.functions.arithmetic import (
    any_positive,
    calibrate,
    clip_probability,
    cycle_position,
    div,
    quantized,
)
from adfunnel.functions.keys import cross_key, integer_text

__all__ = [
    "any_positive",
    "calibrate",
    "clip_probability",
    "cross_key",
    "cycle_position",
    "div",
    "integer_text",
    "quantized",
]
