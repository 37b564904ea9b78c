"""DataFrame operators: audits, quality rules, key checks and sketches."""
