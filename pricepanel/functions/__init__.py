"""Column-level helpers: text rules and distribution tails."""
