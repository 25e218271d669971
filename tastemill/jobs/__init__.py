"""Restartable batch jobs that combine operators and publish their results under a given path."""
