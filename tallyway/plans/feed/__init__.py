"""Microblog pipelines for the follow graph and post fan-out."""
