"""Restartable batch jobs that change the store or publish files."""
