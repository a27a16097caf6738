"""Input readers, output sinks and the model store."""
