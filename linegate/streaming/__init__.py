"""Structured Streaming versions of the gate, the loads and the running audits.

Every query reads a streaming DataFrame of arrival units (staged batches or export
files), keeps a checkpoint, and makes its effect idempotent per unit or per epoch, so a
restart from the checkpoint neither skips nor repeats a unit."""
