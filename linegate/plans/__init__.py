"""Composite flows: transform with the gate, high-water-mark loads, batch replay."""
