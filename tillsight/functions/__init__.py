"""Column expressions shared by the operators: trimming, number and time rules, rounding, membership."""
