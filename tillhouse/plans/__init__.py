"""Schedulable batch jobs composed of sources and operators."""
