"""Input sources and formats: feeds and their decoders, model files, topics and the archive."""
