"""Column expressions shared by the operators: trip metrics, UTC time parts,
strict text parsing and planar geometry, plus the small numpy helper for
exact shape relations used inside Arrow UDFs."""
