"""Preparing text for language-model training: de-duplication, scoring,
filtering, mixing, packing, chat formatting and search, as Spark jobs."""
