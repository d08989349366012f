"""Streaming jobs that train, classify and audit as files arrive."""
