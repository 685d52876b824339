"""Column rules and conversions for fixed-width report fields."""

from reportcut.functions import rules

__all__ = ["rules"]
