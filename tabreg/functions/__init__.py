"""Column expressions and small distributed statistics used by the operators."""

from tabreg.functions.numeric import clip_at_zero, round_half_even

__all__ = ["clip_at_zero", "round_half_even"]
