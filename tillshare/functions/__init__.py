"""Parameter parsing and column expressions shared by the operators."""
