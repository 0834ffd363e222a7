"""Trip and lookup readers, and the table sinks stage jobs write through."""
