"""Streaming jobs that update tables as files arrive. Late-arriving rows are never dropped."""
