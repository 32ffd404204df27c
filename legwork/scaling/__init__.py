"""Size-aware joins, skew-tolerant windows and shared scratch tables, used by all operators."""
