"""Load plans that validate, write, verify, publish and audit a single change to a stored table."""
