"""Resumable micro-batch jobs and stateful streaming operators."""
