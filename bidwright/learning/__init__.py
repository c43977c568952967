"""Jobs that fit a model to the recorded traffic."""
