"""Dataset builders of the roster model and the model that wires them together."""
