"""Column-level logic: payload decoding, cleaning rules, label, severity and routing expressions."""
