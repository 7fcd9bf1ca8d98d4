"""Preparing document corpora for language-model training, as Spark jobs."""
