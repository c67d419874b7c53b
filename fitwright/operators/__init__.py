"""DataFrame operators and the models they fit, independent of where the input is stored."""
