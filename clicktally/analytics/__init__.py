"""Supplementary analyses: attribution, tools, publishers, traffic quality and estimates."""
