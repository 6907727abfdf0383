"""Incremental maintenance: declaration and operation streams, newest-registration merges."""
