"""Column-level building blocks: number text, payload parsing, time math."""
