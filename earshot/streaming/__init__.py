"""Streaming: the play-message codec, event streams, windowed counts and the
replay-safe live-count store."""
