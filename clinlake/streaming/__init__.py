"""Structured Streaming: bronze, silver and fact tables kept current as files arrive."""
